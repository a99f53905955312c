"""Hard negatives for training embedding models: rows of another label that lie almost as near to an anchor as its positives."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored

#: Vectors are summed up in so many segments, coarse ones first.
SEGMENTS = (4, 16, 32)
#: Rows in a block and anchors in a group; each block meets each group in one task.
ROWS, ANCHORS = 8_000, 20_000
#: Rows, and anchors, that are compared at once, and pairs that are scored at once.
STEP, PAIRS = 1_000, 50_000
LEAST, MOST = -(1 << 62), 1 << 62


class Vectors:
    """Integer vectors with the mean and the deviation of each of their segments, at several depths.

    The product of two segments is their length times the product of their means,
    plus that of what remains of each without its mean. The latter is at most the
    product of both lengths, so it bounds the score without being known.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, values
        self.means, self.rests = [], []
        for segments in SEGMENTS:
            bounds = np.unique(np.linspace(0, values.shape[1], segments + 1).astype(int))
            sizes, exact = np.diff(bounds), values.astype(np.float64)
            sums = np.add.reduceat(exact, bounds[:-1], axis=1)
            means = sums / np.sqrt(sizes)
            self.means.append(means)
            self.rests.append(np.sqrt(np.maximum(0, np.add.reduceat(exact**2, bounds[:-1], axis=1) - means**2)))

    def take(self, rows: slice | np.ndarray) -> Vectors:
        out = object.__new__(Vectors)
        out.ids, out.labels, out.values = self.ids[rows], self.labels[rows], self.values[rows]
        out.means, out.rests = [m[rows] for m in self.means], [r[rows] for r in self.rests]
        return out


def _possible(anchors: Vectors, rows: Vectors, pairs: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``pairs`` (anchor by row) whose score may lie between ``low`` and ``high`` of the anchor, after refining the segments."""
    at = np.arange(len(rows.ids))
    for a_means, a_rests, means, rests in zip(anchors.means, anchors.rests, rows.means, rows.rests):
        at = at[pairs[:, at].any(axis=0)]
        middle, reach = a_means @ means[at].T, a_rests @ rests[at].T
        # Far more than rounding can add to a sum of this size.
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        pairs[:, at] &= (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
    return np.nonzero(pairs)


def best_rows(anchors: Vectors, rows: Vectors, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best rows for each anchor and each of its windows from ``low`` to ``high``.

    Only rows of the anchor's label count, or with ``same`` false, only others.
    Free places have the score ``LEAST``. ``low`` and ``high`` have a row for each
    anchor and a column for each window.
    """
    scores = np.full((*low.shape, k), LEAST)
    found = np.full((*low.shape, k), MOST)
    for first in range(0, len(rows.ids), STEP):
        some = rows.take(slice(first, first + STEP))
        pairs = ((anchors.labels[:, None] == some.labels) == same) & (anchors.ids[:, None] != some.ids)
        # A row must reach the last of the best so far in one of the windows.
        a, r = _possible(anchors, some, pairs, np.maximum(low, scores[:, :, -1]).min(axis=1), high.max(axis=1))
        exact = [np.einsum("ij,ij->i", anchors.values[a[i : i + PAIRS]], some.values[r[i : i + PAIRS]]) for i in range(0, len(a), PAIRS)]
        score = np.concatenate([np.empty(0, np.int64), *exact])
        order = np.lexsort((some.ids[r], -score, a))
        a, r, score = a[order], r[order], score[order]
        for w in range(low.shape[1]):
            fits = (score >= low[a, w]) & (score <= high[a, w])
            own, ids, points = a[fits], some.ids[r[fits]], score[fits]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            top = place < k
            more, names = np.full((len(low), k), LEAST), np.full((len(low), k), MOST)
            more[own[top], place[top]], names[own[top], place[top]] = points[top], ids[top]
            both, names = np.hstack([scores[:, w], more]), np.hstack([found[:, w], names])
            order = np.lexsort((names, -both))[:, :k]
            scores[:, w], found[:, w] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return scores, found


def _read(table: pa.Table, width: int) -> tuple[Vectors, np.ndarray]:
    """The vectors of a table and the place of each in it; shorter ones end in zeros, and of rows with one id the least counts."""
    lists = table.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((len(lists), width), np.int64)
    values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
    place = np.unique(ids, return_index=True)[1]
    if len(place) < len(ids):
        order = np.lexsort((*values.T[::-1], labels, ids))
        place = order[np.unique(ids[order], return_index=True)[1]]
    return Vectors(ids[place], labels[place], values[place]), place


def _width(*tables: pa.Table) -> int:
    return max(1, *(max(t.column("vector").combine_chunks().value_lengths().to_pylist(), default=1) for t in tables))


def _search(same: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {n: [np.empty(0, np.int64)] for n in ("anchor_id", "window", "vec_id", "score")}
        if rows.num_rows and asked.num_rows:
            width = _width(rows, asked)
            data, (anchors, place) = _read(rows, width)[0], _read(asked, width)
            windows = [asked.column(c).combine_chunks().flatten().to_numpy().reshape(asked.num_rows, -1)[place] for c in ("low", "high")]
            for first in range(0, len(anchors.ids), STEP):
                part = slice(first, first + STEP)
                scores, ids = best_rows(anchors.take(part), data, same, windows[0][part], windows[1][part], k)
                a, w, i = np.nonzero(scores > LEAST)
                for name, column in zip(out, (anchors.ids[part][a], w, ids[a, w, i], scores[a, w, i])):
                    out[name].append(column)
        return pa.table({n: np.concatenate(c) for n, c in out.items()})

    return search


def _best(rows: DataFrame, anchors: DataFrame, same: bool, k: int, blocks: int, groups: int) -> DataFrame:
    """The ``k`` best rows (``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``) of each window of each anchor."""

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = rows.select("id", "label", "vector", part(blocks).alias("block"), every(groups).alias("group")).groupBy("block", "group")
    right = anchors.select("id", "label", "vector", "low", "high", part(groups).alias("group"), every(blocks).alias("block")).groupBy("block", "group")
    found = left.cogroup(right).applyInArrow(_search(same, k), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``is_anchor`` holds.

    A component ``x`` counts as the whole number ``floor(scale * x)`` and a row's score is
    its inner product with the anchor; higher comes first, ties go to the smaller
    ``vec_id``. An anchor's positives are its best ``positives`` other rows of its label.
    For each, the best ``negatives`` rows of other labels are returned whose score is
    from ``percent[0]`` to ``percent[1]`` hundredths of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    Rows nearer than that are often positives that nobody labelled.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. A shorter vector counts as ending in zeros. Of rows that
    repeat a ``vec_id`` one counts, with the smallest label, then vector.

    Scores are 64-bit whole numbers, which scaled components below ten million can't exceed.

    Anchors in groups meet all rows in blocks, so no task holds more than a group and
    a block, whatever the labels. Scores are exact; bounds from segments spare most of them.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
    rows = stored(
        vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "scaled-vectors",
    )
    anchors = stored(rows.where("anchor").select("id", "label", "vector"), "anchors")
    counts = rows.agg(F.count("*"), F.count_if("anchor")).head()
    blocks, groups = max(1, -(-counts[0] // ROWS)), max(1, -(-counts[1] // ANCHORS))
    open_ = anchors.withColumn("low", F.array(F.lit(LEAST + 1))).withColumn("high", F.array(F.lit(MOST)))
    near = stored(_best(rows, open_, True, positives, blocks, groups), "positives")
    # A share of a positive's score can only lie in its window if that score is not below zero.
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))

    def limits(bound: Callable[[Column], Column], share: int, empty: int) -> Column:
        missing = F.array_repeat(F.lit(empty), F.lit(positives) - F.size("near"))
        return F.concat(F.transform("near", lambda p: bound(p["score"] * share / 100)), missing)

    asked = anchors.join(windows, "id").withColumn("low", limits(F.ceil, percent[0], MOST)).withColumn("high", limits(F.floor, percent[1], LEAST))
    far = _best(rows, asked, False, negatives, blocks, groups)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
