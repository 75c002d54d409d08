"""Exact products, and codes against a plain computation with Python's integers."""

import math
import random

import numpy as np
import pytest

from accesslens.llm import vector_codes as V


def test_products_are_exact_where_one_float_is_not():
    rng = random.Random(1)
    a, b = ([[rng.randrange(-(2**29), 2**29) for _ in range(9)] for _ in range(n)] for n in (20, 7))
    want = [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b] for r in a]
    assert V.exact_products(np.array(a), np.array(b)).tolist() == want
    assert any(abs(v) > 2**53 for row in want for v in row)


def plain(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        near = {i: [best(part, book)[1] for part, book in zip(c, books, strict=True)] for i, c in cut.items()}
        for p, book in enumerate(books):
            for n in range(len(book)):
                own = [cut[i][p] for i in cut if near[i][p] == n]
                if own:
                    book[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {i: [best(part, book) for part, book in zip(c, books, strict=True)] for i, c in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(e for e, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("scale", [4096.0, 3.0, 2.0**25])
def test_codes_match_a_plain_computation(spark, scale):
    rng = random.Random(2)
    rows = [(i * 7, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(12)]) for i in range(150)]
    rows += [(3, rows[4][1]), (5, rows[4][1]), (8, None), (9, [None] + [0.0] * 11), (10, [float("nan")] * 12), (11, [float("inf")] * 12)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, v, "kept", "x") for i, v in rows], "vec_id long, vector array<double>, label string, code string")
    coded, books = V.compress(spark, df, parts=4, entries=5, rounds=3, scale=scale)
    codes, plain_books = plain(rows, 4, 5, 3, scale)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert books.tolist() == plain_books and coded.columns == ["vec_id", "label", "code", "error"]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, vector array<float>")
    coded, books = V.compress(spark, df, parts=2)
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {(1, "0000", 0), (None, "0101", 0)} and books.shape == (2, 2, 1)
    assert V.compress(spark, df.limit(0), parts=2)[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        V.compress(spark, df, parts=3)
