"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from accesslens.llm import shingle_join as J


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()


def plain(rows, size, percent):
    sets = {doc_id: plain_set(text, size) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for n, a in enumerate(keys):
        for b in keys[:n]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {doc_id: (len(members), find(doc_id)) for doc_id, members in sets.items()}


@pytest.mark.parametrize(("words", "percent", "cell_shingles"), [(4, 85, 1 << 20), (4, 85, 500), (5, 80, 1 << 20), (1, 60, 300)])
def test_groups_match_a_comparison_of_all_pairs(spark, words, percent, cell_shingles):
    """Made-up texts with more and more replaced words, a passage that many share, and very short ones."""
    rng = random.Random(words * percent)
    passage = [f"p{n}" for n in range(60)]
    texts = []
    for group in range(12):
        text = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 6, 9, 20, 60, 150, 400]))]
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            if group % 3 == 0:
                copy += passage
            texts.append(" ".join(copy))
            text = rng.choice([text, copy])
    texts += ["A b C", "a B c", "a b c d", "a b c", "one", "ONE", "Ä", "ä", "", " \n", None, "same " * 50, "same " * 60]
    rows = [(n * 3, text) for n, text in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, node string, size int")
    found = J.similar_documents(spark, df, words, percent, cell_shingles)
    want = plain(rows, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want
    assert 20 < len({root for _, root in want.values()}) < len(rows)


def test_similar_sets_share_a_cell():
    rng = np.random.default_rng(3)
    for size in [6, 7, 12, 30, 100, 101, 700, 3000]:
        for _ in range(40):
            members = rng.integers(0, 2**63, 2 * size).astype(np.uint64) * np.uint64(2)
            common = -(-85 * size // 100)
            a, b = np.unique(members[:size]), np.unique(members[size - common : size + rng.integers(0, size * 15 // 100 + 1)])
            both = len(np.intersect1d(a, b))
            if both * 100 >= 85 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert set(np.concatenate(J.cells(a, 85)).tolist()) & set(np.concatenate(J.cells(b, 85)).tolist())


def test_a_set_has_few_keys():
    """Each key is a row to move, so there must be no more than finding all similar sets takes."""
    rng = np.random.default_rng(4)
    for size in [50, 200, 1000, 5000]:
        keys = [len(key) for n in range(size, 2 * size, size // 25) for key in J.cells(np.unique(rng.integers(0, 2**63, n)).astype(np.uint64) * np.uint64(2), 85)]
        assert sum(keys) < 0.3 * sum(range(size, 2 * size, size // 25))


@pytest.mark.parametrize("percent", [50, 60, 85, 95])
def test_similar_sets_of_any_two_sizes_share_a_cell(percent):
    rng = np.random.default_rng(percent)
    for size in range(2, 400, 3):
        members = np.unique(rng.integers(0, 2**63, 3 * size)).astype(np.uint64) * np.uint64(2)
        rng.shuffle(members)
        gone, more = rng.integers(0, size * (100 - percent) // 100 + 1), rng.integers(0, size * (100 - percent) // percent + 1)
        a, b = np.sort(members[:size]), np.sort(members[gone : size + more])
        both = size - gone
        if gone + more and both * 100 >= percent * (size + more):
            assert set(np.concatenate(J.cells(a, percent)).tolist()) & set(np.concatenate(J.cells(b, percent)).tolist())


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (7, text), (2**60 + 1, "other words here now"), (None, None), (9, text + " end"), (9, "something else"), (None, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in J.similar_documents(spark, df).collect()), key=str)
    want = [(None, 7), (7, 7), (2**60 + 1, 2**60 + 1), (None, None), (9, 7), (9, 7), (None, None)]
    assert found == sorted(want, key=str)
    assert J.similar_documents(spark, df.limit(0)).count() == 0
