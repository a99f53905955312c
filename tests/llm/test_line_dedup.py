from __future__ import annotations

import hashlib
from collections import Counter

from pricelens.llm.line_dedup import common_lines, drop_common_lines
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(texts: dict[int, str | None], least: int) -> dict[int, tuple[int, int, str]]:
    keys = {i: [x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in (t or "").split("\n")] for i, t in texts.items()}
    seen = Counter(k for ks in keys.values() for k in set(ks))
    out = {}
    for i, t in texts.items():
        kept = [x for x, k in zip((t or "").split("\n"), keys[i]) if not (k and seen[k] >= least)]
        out[i] = (len(keys[i]), len(keys[i]) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force_on_the_tables(spark, small_root):
    texts = {r["doc_id"]: r["text"] for r in table_rows(small_root, "documents")}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in brute_force(texts, 10).items()}
    got = {r[0]: tuple(r[1:]) for r in common_lines(spark, small_root).collect()}
    assert got == want and any(d for _, d, _ in want.values())


def test_odd_rows_keep_their_columns(spark):
    rows = odd_rows() + [(i, f"Shared Line \nown line {i}\n\nÉtat {i % 2}\nshared line", "en", "s", 1) for i in range(4)]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    out = drop_common_lines(df, min_documents=3)
    assert out.columns == df.columns + ["n_lines", "n_dropped"]
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in out.collect()}
    assert got == brute_force({r[0]: r[1] for r in rows}, 3)
    assert got[0][2] == "own line 0\n\nÉtat 0"


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, "x\ny", "en", "s", 3), (1, "x\ny", "en", "s", 3), (None, "y", None, None, None)], SCHEMA)
    assert [r["text"] for r in drop_common_lines(twice, min_documents=3).orderBy("doc_id").collect()] == ["", "x", "x"]
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
