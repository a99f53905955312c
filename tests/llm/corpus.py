"""Small corpora for the tests: real-looking rows from the test tables, and odd rows made up here."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for their own results, to show that extra columns don't disturb them.
CLASHING = ["size", "target", "key", "words", "blob", "component_id", "score", "position", "start", "_key", "_target", "_text", "_positions", "_lines", "_blob"]


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def odd_rows() -> list[tuple]:
    """Made-up rows: nulls in every column but the id, blanks, repeated texts, control characters, one very long text."""
    rng = random.Random(5)
    words = ["river", "stone", "Été", "straße", "niño", "light", "under", "seven", "moon", "paper", "glass", "x"]
    long_text = " ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(60_000))
    texts = [
        None, "", " ", "\n", "\n\n a \n", "a", "A\tb\x0bc\r\n", "12345 67890", "日本語のテキスト です", "!!! ???", "\x00zero\x00byte",
        "same text here for all of us", "same text here for all of us", "SAME text here for all of us", "  spaced   out  words \n \n", long_text, long_text + " tail",
        "é combining \U0001f600 emoji", "word " * 300,
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts, 10_000)]
    return rows


def with_clashes(df):
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit(f"own {c}") for c in CLASHING})
