"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens go together."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricelens.llm.tables import read_table, stored
from pricelens.llm.tokens import Encoder
from pricelens.llm.worker import kept

#: What ``sentencepiece`` writes for a space.
SPACE = "\u2581"
ROWS = 500
#: Characters and ids of words that a worker remembers.
KNOWN_SIZE = 12_000_000
#: Longer texts are cut into stretches of about so many tokens, which are merged side by side.
STRETCH = 400
#: Links that are counted at once.
LINKS = 2_000_000
#: Pairs of tokens, in a table of which each takes about 60 bytes, that may be sent to every executor.
BROADCAST = 2_000_000
ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair long, times int>>"


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges the token ends of many texts at once, one step of every text at a time.

    ``ends_*`` are the places where tokens end, counted through all texts, and
    ``stops_*`` the number of tokens up to the end of each text. Returns the last token
    on either side of each group, and the links as rectangles (``a_from, a_to, b_from,
    b_to``): a token that a step reaches is linked with all tokens of the other side
    that its group has so far, so every pair of a group comes once.
    """
    a, b = (np.concatenate([[0], stops[:-1]]).astype(np.int64) for stops in (stops_a, stops_b))
    stops, group_a, group_b = stops_a, a, b
    links, cuts = [np.empty((4, 0), np.int32)], [np.empty((2, 0), np.int64)]
    moved_a = moved_b = np.ones(len(a), bool)
    while len(a):
        links.append(np.array([np.where(moved_a, a, group_a), a, np.where(moved_b, b, group_b), b], np.int32))
        end_a, end_b = ends_a[a], ends_b[b]
        moved_a, moved_b = end_a <= end_b, end_b <= end_a
        cut = moved_a & moved_b
        cuts.append(np.array([a[cut], b[cut]]))
        a, b = a + moved_a, b + moved_b
        group_a, group_b = np.where(cut, a, group_a), np.where(cut, b, group_b)
        if not (going := a < stops).all():
            a, b, stops, group_a, group_b, moved_a, moved_b = (x[going] for x in (a, b, stops, group_a, group_b, moved_a, moved_b))
    cut_a, cut_b = np.concatenate(cuts, axis=1)
    return np.sort(cut_a), np.sort(cut_b), np.concatenate(links, axis=1)


def stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens on both sides up to a common end, about ``STRETCH`` apart, the last end included.

    What lies between two common ends can be merged alone, so a very long text takes
    no more steps than others.
    """
    at = np.arange(STRETCH - 1, len(ends_a) + STRETCH - 1, STRETCH).clip(max=len(ends_a) - 1)
    while True:
        other = np.searchsorted(ends_b, ends_a[at])
        apart = ends_b[other] != ends_a[at]
        if not apart.any():
            return np.unique(at) + 1, np.unique(other) + 1
        at = at + apart


def _count_pairs(links: np.ndarray, texts: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair and number of links of each pair of ids linked in a text."""
    sizes = (links[1] - links[0] + 1).astype(np.int64) * (links[3] - links[2] + 1)
    upto, first = np.cumsum(sizes), 0
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + LINKS)))
        (a, a_to, b, _), size = links[:, first:last].astype(np.int64), sizes[first:last]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        wide = np.repeat(a_to > a, size)
        a, b = np.repeat(a, size) + place * wide, np.repeat(b, size) + place * ~wide
        key, count = np.unique(texts[a] << 44 | ids_a[a] << 22 | ids_b[b], return_counts=True)
        keys.append(key)
        counts.append(count)
        first = last
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    low = (1 << 22) - 1
    return key >> 44, (key >> 22 & low) << 32 | key & low, np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)


class PieceEncoder:
    """Ids of a text under a ``sentencepiece`` model that puts a space before it.

    If no piece of the model reaches over the start of a word, the words of a text
    are encoded alone and remembered. Texts with runs of spaces are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names)
        self.known: dict[str, bytes | None] = {}
        self.size = 0

    def _encode(self, texts: list[str]) -> list[bytes | None]:
        """Ids as 32-bit integers; None if they don't spell the text behind a space."""
        found = self.model.encode(texts, num_threads=1)
        return [np.array(ids, "<i4").tobytes() if b"".join([self.bytes[i] for i in ids]) == f" {text}".encode() else None for text, ids in zip(texts, found)]

    def __call__(self, texts: list[str]) -> Iterator[bytes | None]:
        cut = [t.split(" ") if self.by_word and "  " not in f" {t} " else None for t in texts]
        if self.size > KNOWN_SIZE:
            self.known, self.size = {}, 0
        new = list(set().union(*filter(None, cut)) - self.known.keys())
        for word, ids in zip(new, self._encode(new)):
            self.known[word] = ids
            self.size += len(word) + len(ids or "") // 4
        for text, words in zip(texts, cut):
            parts = [self.known[w] for w in words] if words else self._encode([text])
            yield None if None in parts else b"".join(parts)


class Aligner:
    """Two tokenizers: a byte-level one of the ``tokenizers`` library (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.encode_a, self.encode_b = Encoder(path_a, plain=True), PieceEncoder(path_b)
        vocabulary = self.encode_a.tokenizer.get_vocab(with_added_tokens=True)
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # A character stands for each byte.
        self.size_a[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.size_b = np.array([len(b) for b in self.encode_b.bytes])
        self.names = [np.array([f"{i}{mark}" for i in range(max(len(self.size_a), len(self.size_b)))], object) for mark in ",|;"]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of A and B of each text behind a space; none where they don't spell it."""
        a, b = [np.empty(0, np.int64)] * len(texts), [np.empty(0, np.int64)] * len(texts)
        full = [i for i, t in enumerate(texts) if t]
        ids_a, ids_b = self.encode_a([f" {texts[i]}" for i in full]), self.encode_b([texts[i] for i in full])
        for i, own_a, own_b in zip(full, ids_a, ids_b):
            own_a = np.frombuffer(own_a, f"<u{self.encode_a.width}").astype(np.int64)
            if own_b is not None and self.size_a[own_a].sum() == len(texts[i].encode()) + 1:
                a[i], b[i] = own_a, np.frombuffer(own_b, "<i4").astype(np.int64)
        return a, b

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """Ids of all groups in order, each with the mark behind it: those of A, then those of B."""
        out = np.empty(len(ids_a) + len(ids_b), object)
        comma, bar, end = self.names
        names_a, names_b = comma[ids_a], comma[ids_b]
        names_a[cut_a], names_b[cut_b] = bar[ids_a[cut_a]], end[ids_b[cut_b]]
        sizes_a, sizes_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        out[np.arange(len(ids_a)) + np.repeat(cut_b + 1 - sizes_b, sizes_a)] = names_a
        out[np.arange(len(ids_b)) + np.repeat(cut_a + 1, sizes_b)] = names_b
        return out

    def align(self, texts: list[str | None]) -> pa.StructArray:
        a, b = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        text_a = np.repeat(np.arange(len(texts)), n_a)
        if len(ids_a):
            ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
            cut_a, cut_b, links = lockstep(ends_a, ends_b, *stretches(ends_a, ends_b))
            names = self._groups(ids_a, ids_b, cut_a, cut_b).tolist()
        else:
            cut_a, links, names = np.empty(0, np.int64), np.empty((4, 0), np.int32), []
        text, pair, times = _count_pairs(links, text_a, ids_a, ids_b)
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(names[stop - n : stop])[:-1] for stop, n in zip(stops, (n_a + n_b).tolist())]
        listed = pa.StructArray.from_arrays([pa.array(pair), pa.array(times, pa.int32())], ["pair", "times"])
        columns = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(text_a[cut_a], minlength=len(texts)),
            "n_links": np.bincount(text, times, len(texts)).astype(np.int64),
            "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), listed),
        }
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def aligned(path_a: str, path_b: str) -> Callable[[Column], Column]:
    """Aligns the tokens of a text under two vocabularies (see ``Aligner``): a struct as in ``ALIGNMENT``.

    Both tokenize the text behind a space, and strings of special tokens are ordinary
    text. Places where tokens of both end cut them into groups, and all pairs of
    one group are links. ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``, and ``pairs`` has
    each linked pair of ids once, as ``(A << 32) + B``, with the number of its links. Null
    and empty texts, and texts that the tokens don't spell byte for byte, have no tokens.
    """

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = kept(("aligner", path_a, path_b), lambda: Aligner(path_a, path_b))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                yield aligner.align(batch[first : first + ROWS].to_pylist())

    return align.asNondeterministic()


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of each row of ``docs`` (``doc_id``, ``text``) go together, by what is usual in all of them.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups with ``n_links`` links. A pair of ids
    counts as many documents as link it: ``count_sum`` adds that up over the links, and
    ``n_best`` counts links to one of the B ids that go with their A id most often.
    ``groups_sha256`` is a checksum of the groups, empty without tokens. A row that
    repeats counts as a document of its own.

    Pairs are counted once for each document before they are shuffled, so a pair that
    every document has is no hot key. Their counts are broadcast if they are few.
    """
    own = docs.select("doc_id", aligned(path_a, path_b)("text").alias("own"))
    checksum = F.when(F.col("own.n_a") == 0, "").otherwise(F.sha2("own.groups", 256)).alias("groups_sha256")
    rows = own.select(F.monotonically_increasing_id().alias("row"), "doc_id", "own.n_a", "own.n_b", "own.n_groups", "own.n_links", checksum, "own.pairs")
    rows = stored(rows, "aligned-tokens")
    links = rows.select("row", F.explode("pairs").alias("link")).select("row", "link.*")
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("texts")), "linked-pairs")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("texts").alias("most"))
    known = counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST:
        known = F.broadcast(known)
    sums = links.join(known, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.drop("pairs").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *numbers, "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of byte-level tokens with word pieces in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
