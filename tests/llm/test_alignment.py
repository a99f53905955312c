from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricelens.llm import alignment
from pricelens.llm.alignment import Aligner, align_documents, document_alignment
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def libraries(paths):
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=paths[1])


def spelled_tokens(text: str | None, libraries) -> tuple[list, list]:
    """Ids with their bytes under both vocabularies, straight from the libraries; none if they don't spell the text."""
    if not text:
        return [], []
    tokenizer, model = libraries
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i in model.encode(text) for p in [model.id_to_piece(i)]]
    whole = f" {text}".encode()
    return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])


def groups_of(a: list, b: list) -> list[tuple[list[int], list[int]]]:
    def ends(tokens):
        at, out = 0, []
        for _, spelled in tokens:
            at += len(spelled)
            out.append(at)
        return out

    ends_a, ends_b, groups, last = ends(a), ends(b), [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for (i, _), e in zip(tokens, own) if last < e <= cut] for tokens, own in ((a, ends_a), (b, ends_b))))
        last = cut
    return groups


def brute_force(texts: dict[int, str | None], libraries) -> dict[int, tuple]:
    tokens = {i: spelled_tokens(t, libraries) for i, t in texts.items()}
    groups = {i: groups_of(*t) for i, t in tokens.items()}
    links = {i: Counter((x, y) for xs, ys in g for x in xs for y in ys) for i, g in groups.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    out = {}
    for i, own in links.items():
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups[i])
        best = sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in own.items())
        out[i] = (*map(len, tokens[i]), len(groups[i]), sum(own.values()), best, total, hashlib.sha256(text.encode()).hexdigest() if text else "")
    return out


def short(rows: list[dict]) -> list[dict]:
    """The brute force takes the square of a text's length."""
    return [r for r in rows if len(r["text"] or "") < 4000]


def test_short_documents_of_the_table(spark, small_root, paths, libraries):
    rows = short(table_rows(small_root, "documents"))
    docs = spark.createDataFrame([(r["doc_id"], r["text"]) for r in rows], "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in align_documents(docs, *paths).collect()}
    assert got == brute_force({r["doc_id"]: r["text"] for r in rows}, libraries)


@pytest.mark.parametrize("small", [False, True])
def test_odd_texts(spark, paths, libraries, monkeypatch, small):
    """Made-up texts whose tokens end at different places, can't be spelled, or look like special tokens."""
    if small:
        for name, value in {"ROWS": 3, "STRETCH": 2, "LINKS": 5, "BROADCAST": 0}.items():
            monkeypatch.setattr(alignment, name, value)
    texts = [r[1] for r in odd_rows() if len(r[1] or "") < 4000]
    texts += ["a ▁ b", "<|endoftext|> <s></s>", "日本語のテキスト、漢字かな" * 5, "=" * 77, "\U0001f600\U0001f601" * 9, "  two  spaces ", "x \n\n\ty", "ﬁ Ⅳ é", "\x00", " ", "the the the"]
    docs = with_clashes(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA))
    got = {r[0]: tuple(r)[1:] for r in align_documents(docs, *paths).collect()}
    assert got == brute_force(dict(enumerate(texts)), libraries)


def test_a_very_long_text_and_repeated_rows(spark, paths):
    text = max((r[1] or "" for r in odd_rows()), key=len)
    rows = align_documents(spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string"), *paths).collect()
    one, two = (r for r in rows if r["doc_id"] == 1)
    assert one == two and one["n_groups"] > 60_000 and one["count_sum"] >= 2 * one["n_links"]
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_words_alone_encode_like_whole_texts(paths, libraries, small_root):
    aligner = Aligner(*paths)
    texts = [r["text"] for r in table_rows(small_root, "documents") if r["text"]]
    assert [x.tolist() for x in aligner.encode(texts)[1]] == libraries[1].encode(texts)


def test_every_document_is_described(spark, small_root):
    assert document_alignment(spark, small_root).count() == len(table_rows(small_root, "documents"))
