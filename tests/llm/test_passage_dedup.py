from __future__ import annotations

import hashlib

from pricelens.llm.passage_dedup import drop_repeated_passages, repeated_passages
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


def brute_force(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        own = [data[s : s + length] for s in range(len(data) - length + 1)]
        for s, passage in enumerate(own):
            if passage in seen:
                removed[s : s + length] = b"\1" * length
        seen.update(own)
        out[i] = (len(data), sum(removed), len([r for r in bytes(removed).split(b"\0") if r]), bytes(b for b, r in zip(data, removed) if not r))
    return out


def test_matches_brute_force_on_the_tables(spark, small_root):
    want = brute_force([(r["doc_id"], r["text"]) for r in table_rows(small_root, "documents")], 50)
    got = {r[0]: tuple(r[1:]) for r in repeated_passages(spark, small_root).collect()}
    assert got == {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in want.items()}
    assert any(x[1] for x in want.values())


def test_odd_rows(spark):
    rows = odd_rows() + [(i, "ab" * (20 + i) + "the end of it all" * (i % 3), "en", "s", 1) for i in range(12)]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA)).repartition(3)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_passages(df, 25).collect()}
    assert got == brute_force([r[:2] for r in rows], 25)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a passage that is certainly longer than fifty bytes in all"
    rows = [(1, text, None, None, 1), (1, text, None, None, 1), (None, text, None, None, 1)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, len(text)), (1, 0), (1, 0)]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_id_with_two_texts_and_long_runs_of_one_string(spark):
    rows = [(1, "x" * 5000, None, None, 1), (2, "short", None, None, 1), (2, "y" * 30 + "x" * 2600, None, None, 1), (3, "xy" * 2100, None, None, 1)]
    got = {(r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(5000, 0, 0), (5, 0, 0), (2630, 2600, 1), (4200, 0, 0)}
