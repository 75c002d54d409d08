"""Vectors compressed to short codes, in whole numbers throughout.

Components become integers and every vector is cut into equal parts. Each part
position has a codebook of a few entries, found by k-means; a part is stored as the
number of its nearest entry. Distances come from matrix products: integers are
split into limbs so small that no product sum in float64 reaches 2**53, and the limb
products are put together again in 64-bit integers. So every distance is exact, ties
go to the first entry, and the result doesn't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize

# Below this size squared distances, summed over a vector of up to 512 components, fit into 64 bits.
LARGEST = 1 << 26


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as the sum of its limbs, each ``bits`` further up; the last one carries the sign."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact wherever the result fits into 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, high in enumerate(_limbs(a, bits)):
        for j, low in enumerate(_limbs(b, bits)):
            out += (high @ low.T).astype(np.int64) << min(63, bits * (i + j))
    return out


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the entries of ``book`` at the least squared distance, and that distance."""
    beyond = (book * book).sum(1) - 2 * exact_products(rows, book)
    code = beyond.argmin(1)
    return code, (rows * rows).sum(1) + beyond[np.arange(len(rows)), code]


def _parts(numbers: pd.Series, parts: int) -> np.ndarray:
    """The integer vectors of a column as one array: part position, row, component."""
    rows = np.stack(numbers.to_numpy()).astype(np.int64)
    if np.abs(rows).max(initial=0) >= LARGEST:
        raise ValueError(f"scaled components must stay below {LARGEST}; choose a smaller scale")
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _moved(numbers: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the floored mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for frame in frames:
            for position, rows in enumerate(_parts(frame["numbers"], parts)) if len(frame) else ():
                code, _ = nearest(rows, books[position])
                np.add.at(total[position], code, rows)
                count[position] += np.bincount(code, minlength=entries)
        position, entry = count.nonzero()
        summed = count[position, entry]
        yield pd.DataFrame(
            {"position": position, "entry": entry, "count": summed, "total": pd.Series(total[position, entry].tolist(), dtype=object)}
        )

    # One row for each part position and entry reaches the driver, whatever the number of vectors.
    figures = [F.sum(F.get("total", F.lit(n)).cast("decimal(38,0)")).alias(f"total{n}") for n in range(width)]
    found = numbers.mapInPandas(sums, "position INT, entry INT, count BIGINT, total ARRAY<BIGINT>")
    moved = books.copy()
    for row in found.groupBy("position", "entry").agg(F.sum("count").alias("n"), *figures).collect():
        moved[row["position"], row["entry"]] = [int(row[f"total{n}"]) // row["n"] for n in range(width)]
    return moved


def compress(
    spark: SparkSession, vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: float = 4096.0
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (two hex digits a part) and ``error`` in place of ``vector``, and the codebooks.

    Each component x counts as floor(``scale`` * x). The codebooks start as the parts
    of the ``entries`` vectors with the smallest ``vec_id`` (of all, if there are fewer; those
    without an id come last) and move ``rounds`` times; entries that no part is nearest to
    stay. ``error`` is the squared distance of a vector to its code. Vectors that are null or
    hold a null, NaN or infinite component are left out. The rest must have one length,
    which ``parts`` divides. Rows that repeat an id count each. The codebooks have the
    dimensions part position, entry and component.
    """
    usable = F.expr("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    numbers = F.transform("vector", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    kept = materialize(vectors.where(usable).withColumn("vector", numbers), spark, "whole-vectors")
    least, most = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most or (most or 0) % parts:
        raise ValueError(f"vectors have {least} to {most} components, not one length that {parts} divides")
    first = kept.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.zeros((parts, 0, 0), np.int64)
    if first:
        books = _parts(pd.Series([np.array(row["vector"], np.int64) for row in first]), parts)
        for _ in range(rounds):
            books = _moved(kept.select(F.col("vector").alias("numbers")), books)

    @F.pandas_udf("code STRING, error BIGINT")
    def encode(numbers: pd.Series) -> pd.DataFrame:
        found = [nearest(rows, book) for rows, book in zip(_parts(numbers, parts), books, strict=True)] if len(numbers) else []
        codes = np.stack([code for code, _ in found], 1).astype(np.uint8) if found else []
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": sum(error for _, error in found)})

    coded = kept.withColumn("__coded", encode("vector")).select(
        *[c for c in vectors.columns if c not in ("vector", "code", "error")], "__coded.code", "__coded.error"
    )
    return coded, books
