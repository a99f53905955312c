from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import word_bpe
from pricelens.llm.word_bpe import WordBpe, decoder, encoder, word_token_digest
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def encoded(model: WordBpe, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, "<i4").tolist() for ids in model.encode(texts)]


@pytest.mark.parametrize("longest", [2, word_bpe.LONG])
def test_ids_equal_the_library_whatever_was_encoded_before(path, library, monkeypatch, longest):
    """Made-up strings of letters whose case, accents or class are special, blanks of all kinds and special tokens."""
    monkeypatch.setattr(word_bpe, "LONG", longest)
    monkeypatch.setattr(word_bpe, "KNOWN_SIZE", 2000)
    rng, model = random.Random(3), WordBpe(path)
    parts = [*"aAbé ÉßİıſΣσς1²½٣́̀한글ㄱ가中\x1c\x85\xa0\x00'stre.,\n\t​\U0001f600ǅＡﬁ", "the", "ing ", "Ã©", "<|endoftext|>", "<|startoftext|>", "<|"]
    for _ in range(5):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
        assert encoded(model, texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_very_long_words(path, library):
    texts = ["a" * 5000, "".join(random.Random(1).choice("aeinrst") for _ in range(5000)), "日本語" * 500]
    assert encoded(WordBpe(path), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_digest_of_the_table(spark, small_root, library):
    want = {}
    for row in table_rows(small_root, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        want[row["doc_id"]] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    assert {r[0]: tuple(r)[1:] for r in word_token_digest(spark, small_root).collect()} == want


def test_digest_keeps_one_worker_for_each_task(spark, small_root):
    plan = word_token_digest(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_odd_rows_and_unknown_ids(spark, path, library):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    rows = docs.withColumn("ids", encoder(path)("text")).withColumn("back", decoder(path)("ids")).collect()
    assert len(rows) == len(odd_rows()) and rows[0]["size"] == "own size"
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == library.decode(row["ids"], skip_special_tokens=False)
    made = spark.createDataFrame([([320, None, -1, 10**6, 320],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in made.select(decoder(path)("ids")).collect()] == ["a</w> a</w>", "", ""]
    assert docs.limit(0).select(encoder(path)(F.col("text"))).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
