"""Scores how likely a text is abusive, from a lexicon learned from labelled documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.lexicon import PUNCTUATION, LexiconAutomaton
from pricelens.llm.tables import read_table, stored
from pricelens.llm.worker import kept

STEMS = range(4, 10)
#: A stem is lengthened, up to a whole word, while it keeps this share of its texts, so that near matches compare real terms.
KEPT = 0.9
#: Words on either side of a term that tell whether it is quoted.
WINDOW = 10
QUOTED, REPORTED = 0.3, 0.6
OPENING, CLOSING = "\"'“«„‘", "\"'”»“’"
REPORTING = frozenset("said says called wrote quote quoted quotes sagte schrieb zitat nannte dit écrit cite appelé dijo escribió cita llamó".split())
FOUND = "strength double, terms array<string>, misspelled array<string>"
_FOUND_TYPE = pa.struct([("strength", pa.float64()), ("terms", pa.list_(pa.string())), ("misspelled", pa.list_(pa.string()))])


@dataclass(frozen=True)
class ToxicityModel:
    """Abusive word stems, ordinary words that look like misspelled ones, and the curve from strength to probability."""

    stems: tuple[str, ...] = ()
    innocent: frozenset[str] = frozenset()
    misspelled_weight: float = 0.5
    intercept: float = -3.0
    slope: float = 6.0


def context_score(words: list[str], i: int) -> float:
    """1 for a term used by the author, less for one that is quoted or reported."""
    before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
    quoted = any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after if w.rstrip(".,;:!?"))
    reported = any(w.rstrip(":,") in REPORTING for w in before)
    return (QUOTED if quoted else 1.0) * (REPORTED if reported else 1.0)


def _find_terms(model: Broadcast, name: str) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = kept(("terms", name), lambda: LexiconAutomaton(model.value.stems, model.value.innocent, swaps=True))
        weight = (1.0, model.value.misspelled_weight)
        for batch in batches:
            out = []
            for text in batch:
                words = (text.as_py() or "").lower().split()
                hits = [(i, m) for i, m in enumerate(map(lexicon.__getitem__, words)) if m]
                out.append(
                    {
                        "strength": sum(weight[edits] * context_score(words, i) for i, (_, edits) in hits),
                        "terms": sorted({term for _, (term, _) in hits}),
                        "misspelled": sorted({words[i].strip(PUNCTUATION) for i, (_, edits) in hits if edits}),
                    }
                )
            yield pa.array(out, _FOUND_TYPE)

    return find


def _with_terms(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return docs.withColumn("toxicity", _find_terms(docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex)("text"))


def _abusive_stems(sample: DataFrame) -> tuple[str, ...]:
    """Words, or beginnings that many words share, that stand in toxic texts far more often than chance explains."""
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return ()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(*[F.when(F.char_length(w) >= n, F.substring(w, 1, n)) for n in STEMS], F.when(F.char_length(w) >= STEMS.stop, w))))
    counts = sample.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).where("stem is not null")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    # A stem's texts are toxic by chance with at most exp(-texts * divergence); all stems seen are candidates.
    share, base = F.col("toxic") / F.col("texts"), toxic / rows
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.when(share > 0, F.col("texts") * (share * F.log(share / base) + other))
    n_stems = counts.count()
    strong = counts.where((share > 0.8) & (evidence > float(np.log(max(n_stems, 1)) + 3))).collect()
    texts, chosen = {r["stem"]: r["texts"] for r in strong}, []
    for row in sorted(strong, key=lambda r: (-(r["toxic"] + 0.5) / (r["texts"] + 1), len(r["stem"]), r["stem"])):
        if not any(row["stem"].startswith(c) or c.startswith(row["stem"]) for c in chosen):
            longer = [s for s in texts if s.startswith(row["stem"]) and texts[s] >= KEPT * row["texts"]]
            chosen.append(max(longer, key=lambda s: (len(s), texts[s], s)))
    return tuple(chosen)


def _fit_curve(strength: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the logarithm of the strength, with a weak pull to 0, by Newton's method."""
    x, w = np.stack([np.ones(len(strength)), np.log1p(strength)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), x.T @ (toxic - p) - 0.02 * w)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def learn_toxicity(labelled: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Learns from ``labelled`` (``text``, ``toxic`` 0 or 1), of which about ``max_rows`` rows are drawn by a hash of the text.

    They teach the stems, the ordinary words that are one edit from a stem and how
    strength becomes probability; one half of them tells how often a near match
    that the other half doesn't know as an ordinary word is abuse.
    Rows without text or label are skipped; without both kinds of label the
    lexicon is empty.
    """
    labelled = labelled.where("text is not null and toxic is not null")
    parts = 1_000_000
    drawn = F.pmod(F.xxhash64("text"), F.lit(parts))
    least = parts * min(1.0, max_rows / max(1, labelled.count()))
    sample = stored(labelled.where(drawn < least).select("text", "toxic", (drawn % 2 == 0).alias("first")), "toxicity-sample")
    model = ToxicityModel(stems=_abusive_stems(sample.select("text", "toxic")))
    if not model.stems:
        return model
    near = _with_terms(sample, model).select("first", "toxic", F.explode("toxicity.misspelled").alias("word")).collect()
    innocent = frozenset(r["word"] for r in near if not r["toxic"])
    known = {r["word"] for r in near if r["first"] and not r["toxic"]}
    unseen = [r["toxic"] for r in near if not r["first"] and r["word"] not in known]
    model = replace(model, innocent=innocent, misspelled_weight=(sum(unseen) + 1) / (len(unseen) + 2))
    found = _with_terms(sample, model).select("toxicity.strength", "toxic").toPandas()
    intercept, slope = _fit_curve(found["strength"].to_numpy(), found["toxic"].to_numpy(float))
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` to ``docs``: ``score`` (0 to 1), ``strength``, ``terms`` and ``misspelled``.

    ``strength`` adds up the abusive terms of the whole text; those that are
    quoted, reported or misspelled count less. Null and empty texts hold no term
    and get the score of such texts. A column ``toxicity`` of the input is replaced.
    """
    score = 1 / (1 + F.exp(-(model.intercept + model.slope * F.log1p("toxicity.strength"))))
    return _with_terms(docs, model).withColumn("toxicity", F.struct(score.alias("score"), "toxicity.*"))


def held_out() -> Column:
    """A third of the documents, whose labels are never learned from, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, learn_toxicity(docs.join(labels, "doc_id").select("text", "toxic")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), F.col("toxicity.terms").alias("terms"))
