"""Removes passages that already stand in an earlier document, to the byte.

Of the suffixes of all texts only a sample is sorted. Each passage of ``length``
bytes is led by the smallest 20-byte string in it, which is the same wherever the
passage stands. Neighbouring passages with one leader form a stretch. Spark's
external sort brings stretches with equal leaders together; only where they
differ are their passages compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.shingles import BASE, INVERSE, _powers, mix
from pricelens.llm.tables import read_table, stored

LEADER = 20
#: Passages in a stretch at most, so that text of one repeated string falls into short pieces.
STRETCH = 1000
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


class Substrings:
    """Hashes of substrings of one text, read off prefix sums of a polynomial."""

    def __init__(self, data: bytes) -> None:
        values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, len(data) - 1), dtype=np.uint64)])
        self.inverse = _powers(INVERSE, len(data) - 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.inverse[first] + (end - first).astype(np.uint64))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _stretches(length: int) -> Callable[[Column], Column]:
    """Leader, hash, first start and number of passages of each stretch of a text."""

    @F.arrow_udf("array<struct<leader: long, stretch: long, start: int, passages: int>>")
    def find(texts: pa.Array) -> pa.Array:
        parts, ends = [np.empty((4, 0), np.int64)], [0]
        for text in texts:
            data = text.as_py()
            if len(data) >= length:
                own = Substrings(data)
                starts = np.arange(len(data) - LEADER + 1)
                leaders = sliding_min(own.hashes(starts, starts + LEADER), length - LEADER + 1)
                new = np.concatenate([[True], leaders[1:] != leaders[:-1]])
                new[::STRETCH] = True
                first = np.flatnonzero(new)
                passages = np.diff(np.append(first, len(leaders)))
                whole = own.hashes(first, first + passages - 1 + length)
                parts.append(np.stack([leaders[first].view(np.int64), whole.view(np.int64), first, passages]))
                ends.append(ends[-1] + len(first))
            else:
                ends.append(ends[-1])
        leader, stretch, start, passages = np.concatenate(parts, axis=1)
        columns = [pa.array(leader), pa.array(stretch), pa.array(start.astype(np.int32)), pa.array(passages.astype(np.int32))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["leader", "stretch", "start", "passages"]))

    return find


def _pieces(length: int) -> Callable[[Column, Column], Column]:
    """The bytes of the given stretches of a text."""

    @F.arrow_udf("array<struct<leader: long, start: int, piece: binary>>")
    def find(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, stretches):
            data = text.as_py()
            out.append([{"leader": s["leader"], "start": s["start"], "piece": data[s["start"] : s["start"] + s["passages"] - 1 + length]} for s in own.as_py() or []])
        return pa.array(out, pa.list_(pa.struct([("leader", pa.int64()), ("start", pa.int32()), ("piece", pa.binary())])))

    return find


def _cut(length: int) -> Callable[[Column, Column], Column]:
    """A text without the given runs of passages, and what was removed."""
    fields = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            out = []
            for text, own in zip(texts, repeats):
                data = text.as_py()
                change = np.zeros(len(data) + 1, np.int64)
                if own.is_valid:
                    start, passages = (own.values.field(c).to_numpy() for c in ("start", "passages"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + passages - 1 + length, -1)
                removed = np.cumsum(change[:-1]) > 0
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                out.append({"n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": spans, "kept": np.frombuffer(data, np.uint8)[~removed].tobytes()})
            yield pa.array(out, fields)

    return cut


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cuts every byte inside a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes, which may split a character).
    Strings are looked up in the original texts, never across two documents. Null
    is an empty text. Rows that share an id are one document to each other, even
    if their texts differ; a null id comes after all others.
    """
    if length <= LEADER:
        raise ValueError(f"length must exceed {LEADER}")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    docs = docs.select("doc_id", F.hash("data").alias("version"), "data")
    row = ["doc_id", "version"]

    # Both windows share one exchange, as rows with equal leaders already lie together.
    led = docs.select(*row, F.explode(_stretches(length)("data")).alias("at")).select(*row, "at.*")
    same_leader = Window.partitionBy("leader")
    led = led.withColumn("differ", F.min("stretch").over(same_leader) != F.max("stretch").over(same_leader))
    led = led.withColumn("seen", F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("leader", "stretch")))
    shared = stored(led.where("seen or differ").select(*row, "start", "passages", F.when(~F.col("seen"), F.col("leader")).alias("leader")), "shared-stretches")

    # The texts are joined twice in one plan with the same columns, so they are shuffled once.
    unclear = shared.where("leader is not null").groupBy(*row).agg(F.collect_list(F.struct("leader", "start", "passages")).alias("unclear"))
    pieces = docs.join(unclear, row, "left").select(*row, F.explode(_pieces(length)("data", "unclear")).alias("at")).select(*row, "at.*")
    passages = pieces.repartition("leader").select(*row, "leader", "start", "piece", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("i"))
    passages = passages.select(*row, "leader", (F.col("start") + F.col("i")).alias("start"), F.xxhash64(F.substring("piece", F.col("i") + 1, F.lit(length))).alias("passage"))
    again = passages.withColumn("least", F.min("doc_id").over(Window.partitionBy("leader", "passage"))).where("doc_id > least")

    repeats = shared.where("leader is null").select(*row, "start", "passages").union(again.select(*row, "start", F.lit(1)))
    repeats = repeats.groupBy(*row).agg(F.collect_list(F.struct("start", "passages")).alias("repeats"))
    result = docs.join(repeats, row, "left").select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), _cut(length)("data", "repeats").alias("cut"))
    return result.select("doc_id", "cut.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat 50-byte strings of earlier documents, and a digest of the rest."""
    found = drop_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
