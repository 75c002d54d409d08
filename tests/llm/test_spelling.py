"""Near words and their forms against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from accesslens.llm import spelling as S


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def plain(words, min_letters, min_count):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_letters and c >= min_count}
    rows = {}
    for word in n:
        around = [w for w in n if near(w, word)]
        form = min(around, key=lambda w: (-n[w], w), default=None)
        form = form if form and n[form] >= 2 * n[word] else None
        rows[word] = (form, n[word], len(around), n.get(form))
    out = {}
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (row[0], root, *row[1:])
    return out


@pytest.mark.parametrize(("min_letters", "branch_words"), [(1, 20_000), (5, 15)])
def test_variants_match_a_comparison_of_all_pairs(spark, min_letters, branch_words):
    """Made-up words of few letters, so that many are near, and long ones."""
    rng = random.Random(6)
    stems = ["".join(rng.choices("eenaßéxzt", k=rng.randint(1, 9))) for _ in range(60)] + ["e" * 300, "e" * 299 + "n", "e" * 301]
    words = [None, None, None]
    for stem in stems:
        for _ in range(6):
            at, word = rng.randrange(len(stem)), stem
            word = rng.choice([stem, stem[:at] + stem[at + 1 :], stem[:at] + "n" + stem[at:], stem[:at] + "é" + stem[at + 1 :]])
            words += [word] * rng.choice([1, 2, 3, 7, 20])
    df = spark.createDataFrame([(w,) for w in words], "word string")
    found = S.variants(spark, df, min_letters, 2, branch_words=branch_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain(words, min_letters, 2)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == want
    assert any(form and form != root for form, root, *_ in want.values())
    assert S.variants(spark, df.limit(0)).count() == 0


def test_runs_of_letters(spark):
    df = spark.createDataFrame([(1, "Öl ÀB-straße2Rad", "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    assert [tuple(r) for r in S.runs(df).collect()] == [(1, "Öl"), (1, "Àb"), (1, "straße"), (1, "rad")]
