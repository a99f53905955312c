from __future__ import annotations

import math
import os
import random
import zlib

import pytest

from pricelens.llm.cross_parsing import SEGMENT, CrossParser
from pricelens.llm.language import document_languages, identify_language, sample_languages
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lang = {r["doc_id"]: r["lang"] for r in table_rows(root, "documents")}
    rows = document_languages(spark, root).collect()
    assert {r["doc_id"] for r in rows} == set(lang) and len(rows) == len(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in rows)
    tested = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in tested) >= 0.97 * len(tested)


def brute_force_bits(text: str, sample: str) -> float:
    """Greedy longest phrases by substring search."""
    phrases, at = 0, 0
    for first in range(0, len(text), SEGMENT):
        part, at = text[first : first + SEGMENT], 0
        while at < len(part):
            end = at + 1
            while end < len(part) and part[at : end + 1] in sample:
                end += 1
            phrases, at = phrases + 1, end
    return phrases * math.log2(len(sample)) / len(text)


def test_phrases_match_substring_search():
    rng = random.Random(3)
    samples = {k: "".join(rng.choice(letters) for _ in range(400)) for k, letters in {"x": "abcd", "y": "aabe", "z": "é"}.items()}
    texts = ["".join(rng.choice("abcdeq") for _ in range(n)) for n in (1, 2, 50, SEGMENT, SEGMENT + 1, 3 * SEGMENT + 5)]
    bits, lengths = CrossParser(samples).parse(texts)
    assert lengths.tolist() == [len(t) for t in texts]
    for own, text in zip(bits, texts):
        assert own.tolist() == pytest.approx([brute_force_bits(text, samples[k]) for k in "xyz"])


def test_texts_are_parsed_alike_alone_and_together():
    parser = CrossParser({"de": "und der die das und nicht", "en": "and the of to and not"})
    texts = ["... und", "ab", "... und", "", "7 the", "x", "", " a b ", "!"]
    bits, lengths = parser.parse(texts)
    for text, own, length in zip(texts, bits, lengths):
        alone = parser.parse([text])
        assert (own.tolist(), length) == (alone[0][0].tolist(), alone[1][0])


def test_odd_rows_and_empty_tables(spark):
    rows = odd_rows()
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    samples = sample_languages(df)
    assert list(samples) == ["en"] and sample_languages(df.limit(0)) == {}
    out = identify_language(df, samples)
    assert out.columns == df.columns + ["language"]
    for r in out.collect():
        assert (r["language"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    assert {r["language"]["lang"] for r in identify_language(df, {}).collect()} == {"und"}
    assert identify_language(df.limit(0), samples).count() == 0


def test_texts_are_parsed_once_when_the_result_is_filtered_and_used(spark):
    found = identify_language(spark.createDataFrame(odd_rows(), SCHEMA), {"en": "and the of to and not"})
    known = found.where("language.bits < 7").select("doc_id", "language.lang")
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
