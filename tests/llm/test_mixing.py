from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelens.llm.mixing import mix_sources, source_mix
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Shares by weight; whoever is above its limit is fixed there, and the rest is shared again."""
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * level >= most * sizes[s]}
        if not above:
            return out | {s: weights[s] * level for s in open_}
        for s in above:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= above
    return out


def test_targets_are_met_exactly_on_the_tables(spark, small_root):
    docs = table_rows(small_root, "documents")
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs}
    by_source = defaultdict(int)
    for r in docs:
        by_source[r["source"]] += size[r["doc_id"]]
    names = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    want = targets(by_source, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    source, taken = {r["doc_id"]: r["source"] for r in docs}, defaultdict(int)
    rows = source_mix(spark, small_root).collect()
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == by_source[s] and r["taken"] <= 3 * r["size"]
        assert r["target"] == pytest.approx(want[s])
        taken[s] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(rows) == sorted(source_mix(spark, small_root).collect())


def test_mixed_texts_hold_the_taken_words(spark):
    rows = odd_rows()
    df = with_clashes(spark.createDataFrame(rows, SCHEMA)).repartition(3)
    out = mix_sources(df, weights=(1, 6, 2), max_epochs=2)
    assert out.columns == df.columns
    own, taken, size = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(int)
    for _, text, _, source, _ in rows:
        size[source] += len(WORD.findall(text or ""))
    for r in out.collect():
        assert r["text"] == own[r["doc_id"]] or own[r["doc_id"]].startswith(r["text"])
        taken[r["source"]] += len(WORD.findall(r["text"]))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    want = targets(size, {s: (1, 6, 2)[i % 3] for i, s in enumerate(names)}, 2)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want), (taken, want)


def test_weights_by_name_ties_and_empty_table(spark):
    rows = [(1, "a b c d", "en", "x", 7)] * 5 + [(2, "e f g", "en", "y", 5), (3, None, None, None, None)]
    out = mix_sources(spark.createDataFrame(rows, SCHEMA), weights={"x": 1.0}, max_epochs=9)
    assert out.where("source = 'y'").count() == 0
    assert out.select(F.sum(F.size(F.split("text", " ")))).first()[0] in range(18, 24)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
