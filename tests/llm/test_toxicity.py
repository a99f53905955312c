from __future__ import annotations

import os
import random

import pytest

from pricelens.llm.lexicon import LexiconAutomaton
from pricelens.llm.toxicity import ToxicityModel, document_toxicity, learn_toxicity, score_toxicity
from tests.llm.corpus import SCHEMA, odd_rows, table_rows, with_clashes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng, terms = random.Random(1), ["abcab", "abcb", "ccbaab", "bbbbb", "acabcb"]
    lexicon = LexiconAutomaton(terms, innocent={"abca"})
    for _ in range(20_000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(9)))
        exact = [t for t in terms if word.startswith(t)]
        near = [t for t in terms if len(t) >= 5 and edits(word, t) == 1] if word != "abca" else []
        found = lexicon[word]
        if exact:
            assert found == (min(exact, key=len), 0)
        else:
            assert (found is None and not near) or found == (min(near), 1), word


def test_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in table_rows(root, "labels") if r["toxic"] is not None}
    rows = document_toxicity(spark, root).collect()
    assert len(rows) == len(table_rows(root, "documents")) and all(0 <= r["score"] <= 1 for r in rows)
    tested = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    found = sum(p and y for p, y in tested)
    print(found, sum(y for _, y in tested), sum(p for p, _ in tested))
    assert found >= 0.8 * sum(y for _, y in tested) and found >= 0.95 * sum(p for p, _ in tested)


def test_quotation_misspelling_and_odd_rows(spark):
    # Abusive sentences made up for this test.
    made_up = ["you utter moron", "you utter m0ron", 'he said: "you utter moron", and left', "a fine day", "oron is a place"]
    model = ToxicityModel(stems=("moron",), innocent=frozenset({"oron"}))
    rows = odd_rows() + [(i, t, "en", "s", 1) for i, t in enumerate(made_up)]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    out = score_toxicity(df, model)
    assert out.columns == df.columns + ["toxicity"]
    score = {r["doc_id"]: r["toxicity"]["score"] for r in out.collect()}
    assert score[0] > score[1] > score[2] > score[3] == score[4] == pytest.approx(score[10_000])


def test_nothing_to_learn_from(spark):
    labelled = spark.createDataFrame([("a b", 0), (None, 1), ("c", None)], "text string, toxic int")
    assert learn_toxicity(labelled).stems == () and learn_toxicity(labelled.limit(0)).stems == ()


def test_learned_terms_meet_misspelled_and_ordinary_words(spark):
    rng = random.Random(4)
    ordinary = "river stone light under seven moon paper glass table window garden winter idiom".split()
    abusive = ["moron", "idiot", "stupid", "trash", "disgusting"]
    # Labelled texts made up for this test; a rare slip like "moroon" must not shorten the learned term.
    labelled = [(" ".join(rng.choices(ordinary, k=12)) + f" x{i}", 0) for i in range(600)]
    labelled += [(f"{' '.join(rng.choices(ordinary, k=8))} you {abusive[i % 5]} x{i}", 1) for i in range(150)] + [("you moroon", 1)]
    model = learn_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    assert sorted(model.stems) == sorted(abusive)
    # Misspelled insults and ordinary words that begin like insults, made up for this test.
    misspelled = ["m0ron", "idoit", "stuupid", "tr4sh", "disgustlng", "trahs"]
    innocent = ["Morocco", "disguise", "idiom", "stupor", "path", "river"]
    rows = [(i, f"what a {w} that is", None, None, 1) for i, w in enumerate(misspelled + innocent)]
    found = {r["doc_id"]: r["toxicity"] for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [found[i]["misspelled"] for i in range(len(misspelled))] == [[w] for w in misspelled]
    clean = {found[i]["score"] for i in range(len(misspelled), len(rows))}
    assert len(clean) == 1 and all(found[i]["score"] > max(clean) for i in range(len(misspelled)))
