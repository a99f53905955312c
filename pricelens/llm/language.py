"""Tells the language of a text by cross-parsing it against sample texts of known languages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.cross_parsing import CrossParser
from pricelens.llm.tables import read_table
from pricelens.llm.worker import chunks, kept, release

UNKNOWN = "und"
#: Characters over which a lead in bits per character counts for the score.
EVIDENCE = 8
#: Characters parsed at once, which bounds the memory of a worker whatever the size of a batch.
CHUNK = 2_000_000


def sample_languages(labelled: DataFrame, excerpts: int = 50, chars: int = 300) -> dict[str, str]:
    """Sample text of every language in ``labelled`` (``text``, ``lang``): up to ``excerpts`` passages of ``chars`` characters.

    The bound makes the sample small enough for every worker. Passages start at
    places drawn by a hash, equal ones count once, and rows without text or language are skipped.
    """
    first = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - chars, F.lit(0)) + 1) + 1
    passages = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", F.substring("text", first.cast("int"), F.lit(chars)).alias("passage"))
        .distinct()
    )
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage"))
    samples: dict[str, list[str]] = {}
    for lang, passage in passages.withColumn("drawn", drawn).where(F.col("drawn") <= excerpts).orderBy("lang", "drawn").select("lang", "passage").collect():
        samples.setdefault(lang, []).append(passage)
    return {lang: "\n".join(passages) for lang, passages in samples.items()}


def _identify(samples: Broadcast, name: str) -> Callable[[Column], Column]:
    @F.arrow_udf("lang string, score double, bits double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = kept(("languages", name), lambda: CrossParser(samples.value))
        for batch in batches:
            out = []
            for texts in chunks([t or "" for t in batch.to_pylist()], CHUNK):
                bits, lengths = parser.parse(texts)
                for own, length, text in zip(bits, lengths, texts):
                    if not len(own) or not length or length == 1 and not parser.has_letter(text):
                        out.append({"lang": UNKNOWN, "score": 0.0, "bits": None})
                        continue
                    best = int(own.argmin())
                    share = 1 / np.exp2((own[best] - own) * EVIDENCE).sum()
                    out.append({"lang": parser.names[best], "score": float(share), "bits": float(own[best])})
            yield pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64())]))
        release()

    # Otherwise a filter on the result parses every text again, in a second Python worker.
    return identify.asNondeterministic()


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Adds ``language`` to ``docs``: ``lang``, ``score`` (0 to 1) and ``bits`` per character under that language.

    The language is the one whose sample needs the fewest phrases for the whole
    text, by length of the sample; the first by name if several tie. Texts that are null or have no letter,
    and all texts if there is no sample, are ``und`` with score 0. High ``bits``
    mark text unlike any of the languages. A column ``language`` of the input is replaced.
    """
    return docs.withColumn("language", _identify(docs.sparkSession.sparkContext.broadcast(samples), uuid.uuid4().hex)("text"))


def held_out() -> Column:
    """A quarter of the documents, never learned from, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    found = identify_language(docs.select("doc_id", "text"), sample_languages(docs.where(~held_out()).select("text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
