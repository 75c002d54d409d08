"""Bottom-k sketches of documents: the smallest hashes of their word shingles.

The sketch of a text stands for the set of its shingles. Sketches of parts merge
into the sketch of the whole, and two of them estimate how far two texts
resemble each other, how much of one the other contains, and how many distinct
shingles a text has. All functions build Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5


def with_sketch(df: DataFrame, text: Column | str = "text", into: str = "sketch", size: int = SIZE, words: int = WORDS) -> DataFrame:
    """``df`` with the ascending ``size`` smallest distinct hashes of all ``words``-word shingles in ``into``.

    Words end at ASCII white space. A text with fewer words is one shingle; a null
    or one without words has an empty sketch. A column named ``into`` is replaced.
    """
    text = F.col(text) if isinstance(text, str) else text
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = f"__{into}_words"
    df = df.withColumn(hashes, F.transform(tokens, lambda word: F.xxhash64(word)))
    every = ", ".join(f"get({hashes}, i + {n})" for n in range(words))
    shingles = F.expr(
        f"CASE WHEN size({hashes}) = 0 THEN array()"
        f" ELSE transform(sequence(0, greatest(size({hashes}) - {words}, 0)), i -> xxhash64({every})) END"
    )
    return df.withColumn(into, F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)).drop(hashes)


def union(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of the shingles of both."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merged(df: DataFrame, keys: list[str], sketch: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for each value of ``keys``; each task keeps only the smallest hashes of a key before the shuffle."""
    smallest = Window.partitionBy(*keys).orderBy("hash")
    return (
        df.select(*keys, F.explode(sketch).alias("hash"))
        .withColumn("place", F.dense_rank().over(smallest))
        .where(F.col("place") <= size)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("hash")).alias(sketch))
    )


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that are in both; 1 for two texts without words."""
    both = union(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for fewer than ``size``."""
    largest = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that are in ``b`` too; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(union(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The hashes in hexadecimal, 16 digits each."""
    return F.lower(F.array_join(F.transform(sketch, lambda hash_: F.lpad(F.hex(hash_), 16, "0")), ""))


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``; 0 for a null.

    The cuts are looked up in two steps, by block and within it, so a row is compared with
    about twice the square root of their number.
    """
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[start : start + width] for start in range(0, len(cuts), width)] or [[]]

    def literal(numbers: list[int]) -> Column:
        return F.array(*map(F.lit, numbers)).cast("array<bigint>")

    def reached(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda cut: cut <= value))

    block = reached(literal([block[0] for block in blocks[1:]]))
    return block * width + reached(F.get(F.array(*map(literal, blocks)), block))


def with_next(documents: DataFrame, columns: list[str], rows: int = 2000) -> DataFrame:
    """``documents`` with ``next_<column>`` of the row with the next larger ``doc_id``; the first follows the last.

    Rows that share an id follow each other in any order. Those without an id have no next
    row and are nobody's next. Ids are cut into ranges of about ``rows`` rows, 10,000 ranges at most. Each range
    also gets the first row of the range after it, so one shuffle by range is enough.
    """
    spans = max(1, min(10_000, documents.count() // rows))
    cuts = documents.approxQuantile("doc_id", [n / spans for n in range(1, spans)], 1 / (4 * spans)) if spans > 1 else []
    placed = documents.withColumns({"__span": _range_of(F.col("doc_id"), sorted({int(cut) for cut in cuts})), "__extra": F.lit(False)})
    named = placed.where("doc_id IS NOT NULL")
    firsts = sorted(named.groupBy("__span").agg(F.min("doc_id")).collect())
    moved = [(first, firsts[n - 1][0]) for n, (_, first) in enumerate(firsts)]
    into = F.broadcast(documents.sparkSession.createDataFrame(moved, "doc_id BIGINT, __before INT"))
    # The filter reaches the scan, so other columns are only computed for the first rows.
    wanted = named.where(F.col("doc_id").isin([first for first, _ in moved]))
    extra = wanted.join(into, "doc_id").withColumns({"__span": F.col("__before"), "__extra": F.lit(True)}).drop("__before")
    after = Window.partitionBy("__span").orderBy("__extra", "doc_id")
    followed = named.unionByName(extra).withColumns({f"next_{column}": F.lead(column).over(after) for column in columns})
    unnamed = placed.where("doc_id IS NULL")
    return followed.where(~F.col("__extra")).unionByName(unnamed, allowMissingColumns=True).drop("__span", "__extra")
