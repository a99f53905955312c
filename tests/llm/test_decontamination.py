from __future__ import annotations

import hashlib
import re

from pricelens.llm.decontamination import benchmark_passages, find_contamination
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(text: str | None, items: list[tuple], window: int = 13) -> tuple[int, int, list[str]]:
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").translate(LOWER))
        for w in {tuple(own[i : i + window]) for i in range(max(1, len(own) - window + 1))} if own else ():
            for i in range(len(words) - len(w) + 1):
                if words[i] == w[0] and tuple(words[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_matches_brute_force_on_the_tables(spark, small_root):
    items = [(r["item_id"], r["text"]) for r in table_rows(small_root, "benchmark")]
    got = {r["doc_id"]: r for r in benchmark_passages(spark, small_root).collect()}
    docs = table_rows(small_root, "documents")
    assert len(got) == len(docs)
    for r in docs:
        n_words, n_hit, found = brute_force(r["text"], items)
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(found))
        assert row["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)
    assert any(r["n_hit"] for r in got.values())


def test_odd_rows_in_blocks_and_at_once(spark):
    rows = odd_rows()
    items = [(1, "Same text HERE for all"), (2, "the quick, brown"), (3, None), (4, "!!"), (None, "spaced out words"), (3, "word"), (10, "日本語のテキスト"), (5, " ".join(rows[15][1].split()[100:130]))]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {r[0]: brute_force(r[1], items, 5) for r in rows}
    for chars in (10, 10**6):
        out = find_contamination(df, benchmark, window=5, block_chars=chars)
        assert out.columns == df.columns + ["contamination"]
        for r in out.collect():
            c = r["contamination"]
            assert (c["n_words"], c["n_hit"], c["items"]) == want[r["doc_id"]]
            assert sum(len(WORD.findall(r["text"][s["start"] : s["end"]].translate(LOWER))) for s in c["spans"]) == c["n_hit"]


def test_overlapping_items_in_different_blocks(spark):
    passage = [f"w{i}" for i in range(120)]
    items = [(1, " ".join(passage)), (2, " ".join(passage[:100])), (3, " ".join(passage[50:54])), (4, " ".join(passage[90:] + ["more"] * 9))]
    rows = [(1, " ".join(passage), None, None, 1), (2, " ".join(["own"] * 30 + passage[40:80] + ["own"] * 700), None, None, 1), (3, " ".join(passage[60:] + ["more"] * 9 + passage[:30]), None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for order in (items, items[::-1]):
        benchmark = spark.createDataFrame(order, "item_id long, text string").coalesce(1)
        for chars in (10, 10**6):
            for r in find_contamination(docs, benchmark, block_chars=chars).collect():
                c = r["contamination"]
                assert (c["n_words"], c["n_hit"], c["items"]) == brute_force(r["text"], items)
                assert sum(len(WORD.findall(r["text"][s["start"] : s["end"]])) for s in c["spans"]) == c["n_hit"]


def test_empty_tables(spark):
    docs, nothing = spark.createDataFrame(odd_rows()[:6], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert {r["contamination"]["n_hit"] for r in find_contamination(docs, nothing).collect()} == {0}
    assert find_contamination(spark.createDataFrame([], SCHEMA), nothing).count() == 0
