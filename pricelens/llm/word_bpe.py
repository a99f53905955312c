"""Byte-pair encoding with word ends: texts to token ids and back."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.tables import read_table
from pricelens.llm.tokens import LATIN_END, SPELLED
from pricelens.llm.worker import kept

BLANKS = re.compile(r"[ \t-\r]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Longer words are merged from a queue: scanning their ranks would take the square of their length.
LONG = 200
#: Ranks held at once.
CELLS = 1 << 21
#: Characters and ids of the stretches without blanks that a worker remembers.
KNOWN_SIZE = 12_000_000
NONE = 1 << 30
ROWS = 500


class WordBpe:
    """The model in a ``tokenizers`` file whose words end with a suffix, such as ``</w>``.

    The library's own normalizer and pre-tokenizer cut a text into words, except
    where its letters are Latin: there the file's own pattern gives the same words
    at once. Merging and decoding are done here.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, ids = content["model"], content["model"]["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        if not self.suffix or content["decoder"]:
            raise ValueError(f"not a vocabulary with word ends: {path}")
        library = Tokenizer.from_file(path)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pattern = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self.inner, self.last = (np.array([ids.get(chr(c) + end, -1) for c in range(512)]) for end in ("", self.suffix))
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in model["merges"]])
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.joined = np.array([ids[a + b] for a, b in model["merges"]])
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining two parts; ``NONE`` if they don't join or one of them is missing (-1)."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], NONE)

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, spelled with a character for each byte, as 32-bit integers."""
        words, out, first = sorted(words, key=len), {}, 0
        while first < len(words):
            if len(words[first]) > LONG:
                out[words[first]] = self._merge_long(self._parts(words[first : first + 1])[0, :-1].tolist())
                first += 1
                continue
            # Words of about the same length, so that few cells are empty.
            longest = min(LONG, len(words[first]) * 5 // 4 + 1)
            some = words[first : first + CELLS // longest]
            while len(some[-1]) > longest:
                some = some[: next(i for i, w in enumerate(some) if len(w) > longest)]
            out.update(zip(some, self._merge_short(self._parts(some))))
            first += len(some)
        return out

    def _parts(self, words: list[str]) -> np.ndarray:
        """A row for each word with the ids of its characters, then -1."""
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        ids = self.inner[codes]
        ids[ends - 1] = self.last[codes[ends - 1]]
        parts = np.full((len(words), sizes.max() + 1), -1)
        parts[np.arange(parts.shape[1]) < sizes[:, None]] = ids
        return parts

    def _merge_short(self, parts: np.ndarray) -> list[bytes]:
        """Joins the parts of all words at once, one pair of each word at a time.

        ``ranks`` holds the rank of joining each part with the next. In every word the
        least rank goes first, the leftmost of equal ones: the boundary behind it is
        deleted, what follows moves up, and the ranks on both sides are looked up anew.
        """
        out: list[bytes] = [b""] * len(parts)
        places, columns = np.arange(len(parts)), np.arange(parts.shape[1])
        ranks = np.full(parts.shape, NONE)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        while len(parts):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(parts)), at]
            done = least == NONE
            for place, row, size in zip(places[done].tolist(), parts[done].astype("<i4"), (parts[done] >= 0).sum(axis=1).tolist()):
                out[place] = row[:size].tobytes()
            places, parts, ranks, at, least = places[~done], parts[~done], ranks[~done], at[~done], least[~done]
            rows = np.arange(len(parts))
            parts[rows, at] = self.joined[least]
            moved = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
            ranks[rows, at] = self._rank(parts[rows, at], parts[rows, at + 1])
            inner = rows[at > 0]
            before = at[inner] - 1
            ranks[inner, before] = self._rank(parts[inner, before], parts[inner, before + 1])
        return out

    def _merge_long(self, parts: list[int]) -> bytes:
        """The same joins in the same order for one word, with the ranks in a queue."""
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [a for a in lefts if a >= 0 and after[a] < len(parts)]
            found = self._rank(np.array([parts[a] for a in lefts], np.int64), np.array([parts[after[a]] for a in lefts], np.int64))
            for a, rank in zip(lefts, found.tolist()):
                if rank < NONE:
                    heapq.heappush(queue, (rank, a, parts[a], parts[after[a]]))

        offer([*range(len(parts))])
        while queue:
            rank, a, left, right = heapq.heappop(queue)
            b = after[a]
            if parts[a] == left and b < len(parts) and parts[b] == right:
                parts[a], parts[b], after[a] = int(self.joined[rank]), -1, after[b]
                if after[a] < len(parts):
                    before[after[a]] = a
                offer([before[a], a])
        return np.array([p for p in parts if p >= 0], "<i4").tobytes()

    def _words(self, text: str) -> list[str]:
        """The words of a text without special tokens, spelled with a character for each byte."""
        if text and max(text) < LATIN_END:
            words = self.pattern.findall(text.lower())
            return words if text.isascii() and text.isprintable() else [w.encode().decode("latin-1").translate(SPELLED) for w in words]
        return [w for w, _ in self.cut(self.normalize(text))]

    def _cut(self, piece: str) -> list[str]:
        """The words of a stretch without blanks; special tokens in it have a space before them, as no spelled word has."""
        out, at = [], 0
        for hit in self.specials.finditer(piece):
            out += [*self._words(piece[at : hit.start()]), f" {hit.group()}"]
            at = hit.end()
        return out + self._words(piece[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers; strings of special tokens become their ids."""
        # Python also splits at separators that are characters like any other here.
        cut = [BLANKS.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        if self.size > KNOWN_SIZE:
            self.known, self.size = {}, 0
        new = {piece: self._cut(piece) for piece in set().union(*cut) - self.known.keys()}
        ids = {f" {token}": np.array([i], "<i4").tobytes() for token, i in self.special.items()}
        ids |= self.merge(list({w for words in new.values() for w in words} - ids.keys()))
        for piece, words in new.items():
            self.known[piece] = found = b"".join([ids[w] for w in words])
            self.size += len(piece) + len(found) // 4
        return [b"".join([self.known[piece] for piece in pieces]) for pieces in cut]

    def decode(self, ids: list[int | None]) -> str:
        """The tokens of ``ids`` with a space between them; unknown ids are left out."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))


def encoder(path: str) -> Callable[[Column], Column]:
    """Turns a text into its token ids (``array<int>``) under the vocabulary file ``path``; null has none, as the empty text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = kept(("word bpe", path), lambda: WordBpe(path))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                yield _id_lists(model.encode([t or "" for t in batch[first : first + ROWS].to_pylist()]))

    # Otherwise a query that uses the ids twice would encode twice.
    return encode.asNondeterministic()


def decoder(path: str) -> Callable[[Column], Column]:
    """Turns token ids (``array<int>``) into text as the vocabulary spells it; null becomes the empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = kept(("word bpe", path), lambda: WordBpe(path))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                yield pa.array([model.decode(ids or []) for ids in batch[first : first + ROWS].to_pylist()], pa.string())

    return decode


def round_trip(path: str) -> Callable[[Column], Column]:
    """Turns a text into its token ids and the text that these decode to (``struct<ids: array<int>, text: string>``).

    Encoding and decoding in two steps keeps two Python workers for each task, both with a vocabulary
    and the pieces met so far; here one does both.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = kept(("word bpe", path), lambda: WordBpe(path))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                ids = model.encode([t or "" for t in batch[first : first + ROWS].to_pylist()])
                texts = pa.array([model.decode(np.frombuffer(i, "<i4").tolist()) for i in ids], pa.string())
                yield pa.StructArray.from_arrays([_id_lists(ids), texts], ["ids", "text"])

    return code.asNondeterministic()


def word_token_digest(spark: SparkSession, root: str) -> DataFrame:
    """How many word tokens each document has, with checksums of their ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = read_table(spark, root, "documents").select("doc_id", round_trip(path)("text").alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
