from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from pricelens.llm import tokens
from pricelens.llm.token_file import TokenFileReader, TokenFileWriter
from pricelens.llm.tokens import KNOWN_SIZE, Encoder, _files, read_tokens, token_output, write_tokens
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


def test_digest_matches_the_library_on_the_tables(spark, small_root, encode):
    start, want = 0, []
    for r in sorted(table_rows(small_root, "documents"), key=lambda r: r["doc_id"]):
        ids = [*encode(r["text"]), 0]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_output(spark, small_root).orderBy("start").collect()] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [r[1] or "" for r in odd_rows()] + [
        "a  b", "a   b", " a", "a ", "  ", "a \n b", "a\n  b", "a \nb", "it's we'll 'tis", "x  y", "x   y", "<|endoftext|> ok", "tab\t tab", "½ 3½ ² x²", "a\n\n\n b", "　 b", "a \x1c b",
    ]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, f"<u{encoder.width}").tolist() for b in encoder(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("plain", [False, True])
def test_ids_never_depend_on_earlier_texts(path, plain):
    """Made-up strings of words and marks, in batches through one encoder that forgets now and then."""
    rng, encoder = random.Random(8), Encoder(path, plain)
    parts = ["etc", "Mr", "été", "x", " ", " ", " ", ".", ",", "...", "'s", "!", "7", "<|endoftext|>", "\n"]
    for batch in range(40):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(50)]
        if batch == 30:
            encoder.size = KNOWN_SIZE + 1
        want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(b, f"<u{encoder.width}").tolist() for b in encoder(texts)] == [e.ids for e in want]


def test_encoder_forgets_pieces_that_are_no_longer_used(path, monkeypatch):
    """Made-up words, each in one text only, and two that all texts share; all in a single batch."""
    monkeypatch.setattr(tokens, "KNOWN_SIZE", 500)
    monkeypatch.setattr(tokens, "CHUNK", 200)
    encoder = Encoder(path)
    texts = [f"the river {''.join(chr(97 + int(c)) for c in str(i * 7919))} {i}" for i in range(400)]
    largest, got = 0, []
    for ids in encoder(texts):
        largest = max(largest, encoder.size)
        got.append(np.frombuffer(ids, f"<u{encoder.width}").tolist())
    assert got == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert largest < 1200 and {"the", " river"} <= encoder.pieces.keys()


def test_new_words_reach_the_library_together(path):
    """Made-up words with marks, each of which is met once."""
    encoder, strings = Encoder(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            strings.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counting()
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + j)}ré{i * j}!" for j in range(26)) for i in range(26)]
    got = [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder(texts)]
    assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert len(strings) < 2 * len(texts)


def test_folders_in_object_stores_are_known():
    """Made-up address; nothing is read."""
    assert _files("s3a://made-up-bucket/tokens?region=eu-west-1")[1] == "made-up-bucket/tokens"


def test_odd_rows_round_trip_and_single_documents(spark, tmp_path, path, encode):
    rows = odd_rows() + [(10_003, "again", None, None, None), (None, "no id", None, None, None)]
    folder = f"file:{tmp_path}/tokens"
    manifest = write_tokens(with_clashes(spark.createDataFrame(rows, SCHEMA)), folder, path, end_id=7).collect()
    assert sum(r["n_docs"] for r in manifest) == len(rows)
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_tokens(spark, folder).orderBy("start").collect()]
    assert [g[0] for g in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert sorted(map(str, got)) == sorted(str((r[0], [*encode(r[1]), 7])) for r in rows)
    assert sorted(r["doc_id"] for r in read_tokens(spark, folder, [10_003, 10_015]).collect()) == [10_003, 10_003, 10_015]
    write_tokens(spark.createDataFrame([], SCHEMA), f"{folder}-none", path)
    assert read_tokens(spark, f"{folder}-none").count() == 0


def test_frames_stand_alone_and_damage_is_found():
    out = io.BytesIO()
    writer = TokenFileWriter(out, 2, frame_tokens=4)
    docs = {i: np.arange(i, dtype="<u2") for i in range(1, 9)}
    for i, ids in docs.items():
        writer.add(i, ids.tobytes())
    writer.finish()
    reader = TokenFileReader(out)
    opened = []
    frame = reader.frame
    reader.frame = lambda k: opened.append(k) or frame(k)
    assert [(i, ids.tolist()) for i, _, ids in reader.read([5])] == [(5, [0, 1, 2, 3, 4])] and len(opened) == 1
    # Any zstandard reader sees one stream: skippable frames are passed over.
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(d.tobytes() for d in docs.values())
    damaged = bytearray(out.getvalue())
    damaged[int(reader.starts[2]) + 9] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(TokenFileReader(io.BytesIO(bytes(damaged))).read())
