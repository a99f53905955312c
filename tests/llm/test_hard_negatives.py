from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import hard_negatives as hn
from tests.llm.corpus import table_rows, with_clashes

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """All scores of each anchor, from rows with distinct ids and vectors of any length."""
    ok = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = max((len(v) for v, _ in ok.values()), default=0)
    ids = sorted(ok)
    matrix = np.array([ok[i][0] + [0] * (width - len(ok[i][0])) for i in ids], dtype=np.int64).reshape(len(ids), width)
    out = []
    for n, anchor in enumerate(ids):
        if anchor % every:
            continue
        ranked = sorted(((-int(s), i) for i, s in zip(ids, matrix @ matrix[n]) if i != anchor))
        alike = [(i, -s) for s, i in ranked if ok[i][1] == ok[anchor][1]][:positives]
        other = [(i, -s) for s, i in ranked if ok[i][1] != ok[anchor][1]]
        for positive, p in alike:
            fits = [(i, s) for i, s in other if 50 * p <= 100 * s <= 95 * p][:negatives]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("rows, anchors", [(8000, 20000), (700, 30)])
def test_tables_match_brute_force(spark, data_dir, monkeypatch, rows, anchors):
    monkeypatch.setattr(hn, "ROWS", rows)
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    monkeypatch.setattr(hn, "STEP", 300)
    root = os.path.join(data_dir, "sf0.01")
    table = [(r["vec_id"], r["embedding"], r["label"]) for r in table_rows(root, "embeddings")]
    got = found(hn.hard_negatives(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0))
    assert got == brute_force(table, 50) and got


def test_ties_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 40)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 5).astype(float).tolist(), int(rng.integers(3))) for i in range(150)]
    rows += [(i, [1.0, 2.0, 0.5, 0.0, 1.0], i % 2) for i in range(150, 260)]
    rows += [(300, None, 1), (310, [1.0, None], 1), (320, [math.nan] * 5, 1), (330, [math.inf] * 5, 2), (340, [1.0] * 5, None), (350, [], 1), (360, [2.0, 2.0], 0), (None, [1.0] * 5, 1)]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA)).withColumn("block", F.lit("own")).withColumn("low", F.lit("own"))
    want = brute_force(rows, 10)
    assert found(hn.hard_negatives(df, F.col("vec_id") % 10 == 0)) == want
    # Of repeated ids the smallest label counts, and repeated rows count once.
    again = df.union(df).union(df.withColumn("label", F.lit(9)))
    assert found(hn.hard_negatives(again, F.col("vec_id") % 10 == 0)) == want
    assert found(hn.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0)) == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.integers(-300, 300, (60, 37)), np.full((3, 37), 100), np.zeros((2, 37), int)])
    vectors = hn.Vectors(np.arange(65), np.zeros(65, int), values)
    scores = values @ values.T
    for a_means, a_rests in zip(vectors.means, vectors.rests):
        assert (np.abs(scores - a_means @ a_means.T) <= a_rests @ a_rests.T + 1e-3).all()
