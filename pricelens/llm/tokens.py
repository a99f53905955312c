"""Encodes documents as token ids and stores them in files from which single documents can be read."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.tables import read_table, shared_path
from pricelens.llm.token_file import TokenFileReader, TokenFileWriter
from pricelens.llm.worker import chunks, kept, release

#: A space between two blanks: byte-level pre-tokenization doesn't always start a piece there.
INNER_SPACE = re.compile(r" (?<=\s )\s")
#: A space between two words, where a piece always starts.
WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Bytes and ids of pieces that a worker remembers before it forgets those that the texts at hand don't use.
KNOWN_SIZE = 8_000_000
#: Characters cut into pieces at once.
CHUNK = 2_000_000
#: Unknown pieces that the library encodes at once; it takes some hundred bytes for each token.
GROUP = 2000
#: Byte-level models spell each byte as one character: printable ones as in Latin-1, all others from U+0100 on.
SPELLED = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: Below this character, ``str.isalpha`` and the pre-tokenizer agree about letters in every version of Unicode.
LATIN_END = "\u0250"
MANIFEST = "file string, place int, n_docs long, n_tokens long"


def _binary(ends: np.ndarray, data: bytes) -> pa.Array:
    """The parts of ``data`` that stop at ``ends``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)])


class Encoder:
    """Token ids of a text as little-endian bytes, as ``Tokenizer.encode`` gives them with ``add_special_tokens=False``.

    Strings of special tokens in a text become their ids, or with ``plain`` are ordinary text. With a byte-level
    tokenizer each space between words starts a new piece, so texts are cut there and
    the library encodes each distinct piece once, thousands in one string; the pieces are kept, beyond
    ``KNOWN_SIZE`` only those in use. Pieces and ids are Arrow arrays, which take a tenth of the memory
    of Python's strings. Texts with added tokens and other tokenizers are encoded whole.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.by_piece = type(cut).__name__ == "ByteLevel" and cut.use_regex and not cut.add_prefix_space
        self.by_piece &= self.tokenizer.normalizer is None and not any(" " in t for t in self.added)
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of text that each id stands for.
        self.lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.size = 0

    @property
    def pieces(self) -> dict[str, bytes]:
        """The pieces that are remembered, and their ids."""
        return dict(zip(self.known.to_pylist(), self.ids.to_pylist()))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of pieces that are a space and a word each, so that they stay apart in a single string."""
        [encoded] = self.tokenizer.encode_batch_fast(["".join(words.to_pylist())], add_special_tokens=False)
        ids = np.array(encoded.ids, f"<u{self.width}")
        token_ends, word_ends = np.cumsum(self.lengths[ids]), np.cumsum(pc.binary_length(words).to_numpy())
        at = np.searchsorted(token_ends, word_ends)
        if len(ids) == 0 or token_ends[-1] != word_ends[-1] or (token_ends[at] != word_ends).any():
            # The vocabulary lacks some bytes.
            return pa.array(self._encode(words.to_pylist()), pa.large_binary())
        return _binary((at + 1) * self.width, ids.tobytes())

    def _learn(self, pieces: pa.Array) -> None:
        is_word = pc.match_substring_regex(pieces, r"(?s)^ [^\pZ\pC](.*[^\pZ\pC])?$")
        words, others = pieces.filter(is_word), pieces.filter(pc.invert(is_word))
        ids = [self._encode_words(words.slice(i, GROUP)) for i in range(0, len(words), GROUP)]
        ids = pa.concat_arrays([*ids, pa.array(self._encode(others.to_pylist()), pa.large_binary())])
        place = np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable").argsort()
        self.known, self.ids = pa.concat_arrays([self.known, pieces]), pa.concat_arrays([self.ids, ids.take(pa.array(place))])

    def _encode_pieces(self, texts: list[str]) -> Iterator[bytes]:
        marked = [WORD_SPACE.sub("\0 ", t) if INNER_SPACE.search(t) else t.replace(" ", "\0 ") for t in texts]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        pieces = cut.flatten().dictionary_encode()
        if self.size > KNOWN_SIZE:
            used = pc.is_in(self.known, pieces.dictionary)
            self.known, self.ids = self.known.filter(used), self.ids.filter(used)
        at, n_known = pc.index_in(pieces.dictionary, self.known), len(self.known)
        self._learn(pieces.dictionary.filter(at.is_null()))
        self.size = sum(pc.sum(pc.binary_length(x)).as_py() or 0 for x in (self.known, self.ids))
        new = np.cumsum(at.is_null().to_numpy(zero_copy_only=False)) + n_known - 1
        ids = self.ids.take(pc.coalesce(at.cast(pa.int64()), pa.array(new))).take(pieces.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        for start, end in zip(bounds, bounds[1:]):
            yield bytes(data[start:end])

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for part in chunks(texts, CHUNK):
            whole = [not self.by_piece or any(t in text for t in ("\0", *self.added)) for text in part]
            by_piece = self._encode_pieces([t for t, w in zip(part, whole) if not w]) if not all(whole) else iter(())
            for text, is_whole in zip(part, whole):
                yield self._encode([text])[0] if is_whole else next(by_piece)


def _files(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path of Spark's, and the path in it; Arrow knows Hadoop's ``s3a`` and ``s3n`` as ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, plain: bool = False) -> DataFrame:
    """Writes ``docs`` as token files under ``folder``, in ascending order of ``doc_id`` (null first).

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine. Each
    document gets ``end_id`` after its last id; null and empty texts are that id
    alone. Strings of special tokens in a text become their ids; with ``plain`` they
    are ordinary text. Documents are dealt into ranges of ids; each task streams its range into
    one file, which gets its final name when complete, so a repeated task replaces
    it. Returns the manifest, one row per file, which is stored in the folder too.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, place = kept(("encoder", tokenizer, plain), lambda: Encoder(tokenizer, plain)), TaskContext.get().partitionId()
        files, path = _files(folder)
        name = f"part-{place:06d}.tokens"
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        writer, own = None, f"{path}/.{name}-{uuid.uuid4().hex}"
        for batch in batches:
            if writer is None:
                out = files.open_output_stream(own)
                writer = TokenFileWriter(out, encode.width)
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.finish()
            out.close()
            files.move(own, f"{path}/{name}")
            n_tokens = int(np.array([d[3] for d in writer.documents], np.int64).sum())
            yield pa.RecordBatch.from_pydict({"file": [name], "place": pa.array([place], pa.int32()), "n_docs": [len(writer.documents)], "n_tokens": [n_tokens]})
        release()

    files, path = _files(folder)
    files.create_dir(path)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Documents of the token files under ``folder``: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids``.

    With ``doc_ids``, only frames that hold one of these documents are decompressed.
    """
    before = F.sum("n_tokens").over(Window.orderBy("place")) - F.col("n_tokens")
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{path}/{row['file']}") as file:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFileReader(file).read(doc_ids):
                        rows.append((doc_id, row["before"] + start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > 1 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)
        release()

    # One file a task: the hash of a small table's rows would put several files into one.
    return manifest.repartitionByRange(max(1, manifest.count()), "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    return token_digest(read_table(spark, root, "documents"))


def token_digest(docs: DataFrame) -> DataFrame:
    """Writes ``docs`` to a new folder of token files and describes what the files hold.

    ``ids_crc32`` is the checksum of a document's ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    folder = shared_path(spark, "tokens")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
