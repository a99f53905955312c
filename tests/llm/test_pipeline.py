from __future__ import annotations

import corpus_pipeline as cp
from tests.llm.corpus import SCHEMA, odd_rows


def test_all_stages_on_the_tables(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = {None: docs}
    for name, stage in cp.STAGES[:-1]:
        before = list(kept.values())[-1]
        kept[name] = cp.stored(stage(spark, before, small_root), "stage")
        assert kept[name].columns == docs.columns and kept[name].dtypes == docs.dtypes
        assert kept[name].select("doc_id").subtract(before.select("doc_id")).isEmpty()
    counts = [df.count() for df in kept.values()]
    assert counts[1] >= 0.95 * counts[0] and counts[0] > counts[2] > counts[3] > 0
    out = cp.run(spark, small_root)
    assert out.count() == counts[-1] and out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_odd_rows_and_empty_table(spark, small_root):
    for rows in (odd_rows() + [(None, "no id but some words", None, None, None)] * 2, []):
        docs = spark.createDataFrame(rows, SCHEMA)
        for _, stage in cp.STAGES:
            docs = cp.stored(stage(spark, docs, small_root), "stage")
        assert (docs.count() > 0) == bool(rows)


def test_one_row_of_each_group_when_ids_repeat_or_are_missing(spark, small_root):
    texts = ["the river runs under seven stones", "a paper moon over the glass garden", "winter light falls on an empty table"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = cp.keep_one_of_each_group(spark, docs, small_root)
    assert kept.columns == docs.columns
    assert sorted([(r["text"], r["doc_id"]) for r in kept.collect()], key=str) == sorted(zip(texts, [1, 1, None]), key=str)
