from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import neighbours as nn
from tests.llm.corpus import table_rows


def brute_force(rows: list[tuple[int, list[float] | None]], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ok = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids, matrix, out = np.array(sorted(ok)), np.array([ok[i] for i in sorted(ok)]), {}
    for q in ids[ids % every == 0]:
        d = np.sqrt(((matrix - ok[q]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, d)) if ids[j] != q][:k]
        out[int(q)] = [(int(ids[j]), float(d[j])) for j in order]
    return out


def recall(rows, want: dict) -> float:
    got: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(got[r["query_id"]]) == r["rank"]
    assert got.keys() == {q for q, w in want.items() if w}
    assert all(len(got[q]) == len(w) and got[q] == sorted(got[q], key=lambda x: (x[1], x[0])) for q, w in want.items() if w)
    return sum(len({i for i, _ in got[q]} & {i for i, _ in w}) for q, w in want.items() if w) / max(1, sum(map(len, want.values())))


@pytest.mark.parametrize("cell", [2000, 50])
def test_recall_on_the_tables(spark, data_dir, monkeypatch, cell):
    monkeypatch.setattr(nn, "CELL", cell)
    root = os.path.join(data_dir, "sf0.1")
    want = brute_force([(r["vec_id"], r["embedding"]) for r in table_rows(root, "embeddings")], 100, 10)
    assert recall(nn.embedding_neighbours(spark, root).collect(), want) >= 0.95


def test_odd_vectors_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(nn, "CELL", 20)
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(6).tolist()) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 700)]
    rows += [(700, None), (800, [0.0] * 6), (900, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1000, [float("nan")] * 6), (1100, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("bound", F.lit("own")).withColumn("cell", F.lit("own"))
    got = nn.nearest_neighbours(df, F.col("vec_id") % 100 == 0, k=5).collect()
    assert recall(got, brute_force(rows, 100, 5)) >= 0.9
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 400] == [300, 301, 302, 303, 304]
    few = df.where("vec_id < 3")
    assert nn.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nn.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
