"""Sketches against sets of shingles, and the next document by id."""

import random

from pyspark.sql import functions as F

from accesslens.llm import sketches as K


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    rng = random.Random(6)
    pairs = [("", ""), ("a b", "a b"), ("a b", ""), ("one two three four five six", "two three four five six")]
    for size in (30, 800):
        words = [str(rng.randint(0, 10**6)) for _ in range(size)]
        pairs += [(" ".join(words), " ".join(words[: size * 3 // 4] + ["x"] * 5)), (" ".join(words), "\n".join(words))]
    df = K.with_sketch(K.with_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "ka"), "b", "kb")
    rows = df.select("*", K.resemblance(F.col("ka"), F.col("kb")), K.containment(F.col("kb"), F.col("ka")), K.distinct_shingles(F.col("ka"))).collect()
    for a, b, _, _, near, inside, count in rows:
        x, y = shingles(a), shingles(b)
        exact = len(x | y) < K.SIZE
        assert abs(near - (len(x & y) / len(x | y) if x | y else 1)) <= (1e-9 if exact else 0.15)
        assert abs(inside - (len(x & y) / len(y) if y else 1)) <= (1e-9 if exact else 0.25)
        assert abs(count - len(x)) <= (0 if len(x) < K.SIZE else 0.3 * len(x))


def test_merged_parts_equal_the_whole(spark):
    rng = random.Random(7)
    parts = [(n % 2, " ".join(str(rng.randint(0, 300)) for _ in range(150))) for n in range(8)] + [(0, None)]
    df = K.with_sketch(spark.createDataFrame(parts, "k int, text string"))
    for row in K.merged(df, ["k"]).collect():
        whole = {h for r in df.where(F.col("k") == row.k).select(K.with_sketch(df, size=10**6).columns[-1]).collect() for h in r[0]}
        assert row.sketch == sorted(whole)[: K.SIZE]


def test_next_document_wraps_around(spark):
    ids = [5, 9, -3, 10**12, 7, 8]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(ids)
    expected = {i: str(order[(n + 1) % len(order)]) for n, i in enumerate(order)}
    for rows in (2000, 2):
        assert {r.doc_id: r.next_text for r in K.with_next(df, ["text"], rows).collect()} == expected
    assert [r.next_text for r in K.with_next(df.limit(1), ["text"]).collect()] == [df.first().text]
    assert K.with_next(df.limit(0), ["text"]).count() == 0


def test_next_document_beside_odd_rows(spark):
    """Rows without an id, repeated ids, and columns of the caller that are named like ranges."""
    rows = [(None, "none", 1, 2), (None, "none", 1, 2), (2**61, "last", 3, 4), (-5, "first", 5, 6), (7, "twin", 7, 8), (7, "twin", 7, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, span int, extra int")
    for size in (2000, 1):
        found = K.with_next(df, ["text"], size)
        assert found.columns == ["doc_id", "text", "span", "extra", "next_text"]
        assert sorted(map(str, found.drop("next_text").collect())) == sorted(map(str, df.collect()))
        assert sorted((r.text, r.next_text) for r in found.where("doc_id IS NOT NULL").collect()) == [
            ("first", "twin"), ("last", "first"), ("twin", "last"), ("twin", "twin"),
        ]
        assert [r.next_text for r in found.where("doc_id IS NULL").collect()] == [None, None]


def test_ranges_count_the_cuts_below(spark):
    values = [None, -9, 0, 1, 2, 3, 50, 51, 99, 10**15]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for cuts in ([], [1], [0, 1, 2], list(range(0, 100, 3))):
        found = {r.v: r.n for r in df.select("v", K._range_of(F.col("v"), cuts).alias("n")).collect()}
        assert found == {v: 0 if v is None else sum(cut <= v for cut in cuts) for v in values}
