"""Texts like the target get lower scores than others, from exact counts."""

import math
import random
from collections import Counter

import pytest

from accesslens.llm import domain_scores as D


def test_scores_tell_domains_apart(spark):
    rng = random.Random(3)
    kinds = [[f"{kind}{i}" for i in range(50)] for kind in "ab"]
    rows = [(n, " ".join(rng.choices(kinds[n % 2], k=60))) for n in range(200)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    target = df.where("doc_id % 2 = 0 AND doc_id < 100")
    scores = {r.doc_id: r for r in D.with_domain_score(spark, df, target).collect()}
    assert max(scores[n].score for n in range(100, 200, 2)) < min(scores[n].score for n in range(101, 200, 2))
    assert scores[200].score == scores[201].score == 0 and scores[200].target_loss is None
    assert sum(r.n_words for r in scores.values()) == 200 * 60
    assert D.with_domain_score(spark, df.limit(0), target).count() == 0


def _mean_loss(words, texts, wanted, distinct):
    single = Counter(w for text in texts for w in text)
    pairs = Counter(p for text in texts for p in zip(text, text[1:]))
    scale = wanted / single.total()
    alone = [(single[w] * scale + D.PRIOR / distinct) / (wanted + D.PRIOR) for w in words]
    after = [
        (pairs[a, b] * scale + D.PRIOR * p) / (single[a] * scale + D.PRIOR) for a, b, p in zip(words, words[1:], alone[1:])
    ]
    return -sum(map(math.log, [alone[0], *after])) / len(words)


def test_every_word_and_pair_has_its_own_count(spark):
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(10 ** rng.choice((1, 3, 9)))}" for _ in range(3000)] for _ in range(300)]
    df = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    target, background = texts[:100], texts[:250]  # the last 50 are in neither
    distinct = len({w for text in texts for w in text})
    assert distinct > 1 << 18
    rows = D.with_domain_score(spark, df.repartition(7), df.where("doc_id < 100"), df.where("doc_id < 250")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    for r in (r for r in rows if r.doc_id % 60 == 59):
        assert r.target_loss == pytest.approx(_mean_loss(texts[r.doc_id], target, 300_000, distinct))
        assert r.background_loss == pytest.approx(_mean_loss(texts[r.doc_id], background, 300_000, distinct))
