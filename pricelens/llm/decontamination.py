"""Finds passages of benchmark questions and answers in documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table
from pricelens.llm.worker import kept, release

#: Bytes of UTF-8 text that belong to words, in lower case; all others separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, n_hit long, items array<string>, runs array<struct<first: int, last: int>>, spans array<struct<start: int, end: int>>"
_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Vocabulary(dict):
    """Numbers of the words that occur in benchmark items; 0 for every other word."""

    def __missing__(self, word: bytes) -> int:
        return 0


class WindowFinder:
    """One Aho-Corasick automaton over all word windows of some benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item that has
    words is one window.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.numbers = Vocabulary()
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text))
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[i : i + window], set()).update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, ids in owners.items():
            self.automaton.add_word(words, (len(words), ids))
        self.automaton.make_automaton()
        self.empty = not owners

    def find(self, text: str | None, earlier: dict | None) -> dict:
        """Runs of words inside windows, joined with those an ``earlier`` set of items has left."""
        words = _words(text)
        runs = [(r["first"], r["last"]) for r in earlier["runs"]] if earlier else []
        items = set(earlier["items"]) if earlier else set()
        if not self.empty:
            for last, (length, ids) in self.automaton.iter(tuple(map(self.numbers.__getitem__, words))):
                items |= ids
                if runs and runs[-1][0] <= last - length + 1 <= runs[-1][1] + 1:
                    runs[-1] = (runs[-1][0], max(runs[-1][1], last))
                else:
                    runs.append((last - length + 1, last))
        runs = _merged(runs)
        spans = []
        if runs:
            at = [m.span() for m in WORD.finditer(text)]
            spans = [{"start": at[first][0], "end": at[last][1]} for first, last in runs]
        return {
            "n_words": len(words), "n_hit": sum(last - first + 1 for first, last in runs), "items": sorted(items),
            "runs": [{"first": first, "last": last} for first, last in runs], "spans": spans,
        }


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(items, window: int, name: str) -> Callable[[Column, Column], Column]:
    """A column function that runs the automaton of the broadcast ``items``, built once in each Python worker."""

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find = kept(("benchmark", name), lambda: WindowFinder(items.value, window)).find
        for texts, earlier in batches:
            yield pa.array([find(t.as_py(), e.as_py()) for t, e in zip(texts, earlier)], _FOUND_TYPE)
        release()

    return scan


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, chars = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and chars + len(text or "") > block_chars:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text or "")
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 1_000_000) -> DataFrame:
    """Adds ``contamination`` to ``docs``: which benchmark items each text repeats, and where.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, compared with A-Z in lower case. The struct holds ``n_words``,
    ``n_hit`` (words inside any window of an item), ``items`` (ids as sorted
    strings), ``runs`` (first and last word of each run that was hit) and
    ``spans`` (the same runs as character offsets in the original text). Null
    texts have no words; items without words never occur; an item without an id
    marks words but is not listed. A column ``contamination`` of the input is replaced.

    Each text is scanned once for up to ``block_chars`` characters of benchmark
    text, which bounds the broadcast and the automaton; a larger benchmark takes
    further scans that add to the same runs.
    """
    context = docs.sparkSession.sparkContext
    found = F.lit(None).cast(f"struct<{FOUND.replace(' long', ': bigint').replace(' array', ': array')}>")
    out = docs.withColumn("contamination", found)
    for block in _blocks(benchmark, block_chars):
        out = out.withColumn("contamination", _scan(context.broadcast(block), window, uuid.uuid4().hex)("text", "contamination"))
    return out


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether at least ``least_share`` of a text's words, and at least one, are benchmark passages."""
    found = F.col("contamination")
    return (found["n_hit"] > 0) & (found["n_hit"] * round(1 / least_share) >= found["n_words"])


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark")).withColumn("contaminated", is_contaminated())
    c = F.col("contamination")
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"), F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"), "contaminated",
    )
