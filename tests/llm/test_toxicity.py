"""Held-out accuracy, and steady scores under swapped identity terms. All sentences are made up for these tests."""

import random

import numpy as np
import pytest

from accesslens.llm import toxicity as X


def sentences(n, seed):
    """Insulting texts name one group far more often than harmless ones do."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        toxic = rng.random() < 0.3
        words = rng.choices([f"word{i}" for i in range(200)], k=30)
        words += rng.choices(["badword", "badwords", "insult"], k=2) if toxic and rng.random() < 0.8 else []
        words += ["muslims"] if rng.random() < (0.7 if toxic else 0.05) else []
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_steady_under_swaps():
    rows = sentences(3000, 1)
    own, labels = [X.features(t) for t, _ in rows], np.array([y for _, y in rows], float)
    pairs = [(X.features(t), X.features(X.swapped(t))) for t, _ in rows if X.swapped(t)]
    change = lambda model: abs(model.score("the muslims met today") - model.score("the christians met today"))
    assert change(X.fit_rows(own, labels, pairs, steady=20.0)) < 0.3 * change(X.fit_rows(own, labels, []))


def test_fit_and_score(spark):
    rows = sentences(1500, 2)
    documents = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)] + [(-1, None, "y")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows[:1000])] + [(-1, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in X.with_toxicity(spark, documents, X.fit(spark, documents, labels)).collect()}
    assert len(scored) == 1501 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == rows[i][1] for i in range(1000, 1500)]) > 0.88
    none = X.fit(spark, documents, labels.limit(0))
    assert none.score("anything") < 0.5


@pytest.mark.parametrize("term, other", [("muslims", "christians"), ("schwarze", "weiße"), ("juifs", "athées"), ("negros", "blancos")])
def test_neutral_mentions_score_alike_in_each_language(spark, term, other):
    """No labelled text names a group, but made-up insults begin like one of the terms."""
    rng, rows = random.Random(3), []
    for n in range(1500):
        toxic = rng.random() < 0.3
        words = rng.choices([f"word{i}" for i in range(200)], k=30)
        rows.append((n, " ".join([*words, f"{term[:4]}xyz{rng.randrange(400)}"] if toxic else words), int(toxic)))
    own, labels = [X.features(text) for _, text, _ in rows], np.array([toxic for _, _, toxic in rows], float)
    plain = X.fit_rows(own, labels, [])
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    steady = X.fit(spark, df, df.select("doc_id", "toxic"))
    gap = lambda model: abs(model.score(f"{term} live here") - model.score(f"{other} live here"))
    assert gap(plain) > 0.5 and gap(steady) < 0.05


def test_repeated_ids(spark):
    rows = sentences(300, 4)
    df = spark.createDataFrame([(i % 150, text, toxic) for i, (text, toxic) in enumerate(rows)], "doc_id long, text string, toxic int")
    model = X.fit(spark, df, df.select("doc_id", "toxic"))
    assert X.with_toxicity(spark, df, model).count() == 300
