"""SimHash fingerprints and groups of documents whose fingerprints differ in few bits.

Close fingerprints are found in three steps. Each fingerprint is mapped to the
number of set bits in each of its 32 two-bit segments. Two fingerprints differ in
at least as many bits as the Manhattan distance of these counts, so a grid
range-join on the counts finds every close pair; candidates are then compared bit
by bit. The join runs on each half of the segments alone: when at most five bits
differ, one half differs by at most two, and two points at most two apart both
touch a common cell if each is entered in its own cell and the adjoining ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.llm.components import connected, local_stars
from accesslens.session import materialize

# Fingerprints of one cell that one task compares; a fuller cell is compared in parts.
CELL_ROWS = 4096
MAX_BITS = 5


def fingerprint(text: str | None, words: int = 4) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; zero for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is
    set in over half of the XXH64 values (seed 42) of all shingles, repeats included.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = (np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1).cumsum() - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)), ">u8", len(ends))
    set_ = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        set_ += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_ > len(hashes)).view(">i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint", words: int = 4) -> DataFrame:
    """``df`` with the fingerprint of its whole ``text`` column; a null counts as empty."""

    @F.pandas_udf(T.LongType())
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype=np.int64)

    return df.withColumn(into, compute(F.col(text)))


def _cells(fingerprints: DataFrame) -> DataFrame:
    """Grid cells that each fingerprint is entered in: its own and the adjoining ones of each half."""
    halves = fingerprints.select(
        "fingerprint", F.posexplode(F.expr("array(fingerprint & 4294967295, shiftrightunsigned(fingerprint, 32))"))
    ).selectExpr("fingerprint", "pos AS half", "(col & 1431655765) + (shiftright(col, 1) & 1431655765) AS counts")
    above = "filter(sequence(0, 30, 2), k -> (shiftright(counts, k) & 3) < 2)"
    below = "filter(sequence(0, 30, 2), k -> (shiftright(counts, k) & 3) > 0)"
    entered = F.expr(
        f"concat(array(counts), transform({above}, k -> counts + shiftleft(1L, k)),"
        f" transform({below}, k -> counts - shiftleft(1L, k)))"
    )
    cells = halves.select("fingerprint", "half", F.explode(entered).alias("cell"))
    return cells.selectExpr("shiftleft(CAST(half AS BIGINT), 32) | cell AS cell", "fingerprint")


def _split_full_cells(cells: DataFrame, rows: int) -> DataFrame:
    """Cells with a ``part``: a cell of more than ``rows`` is dealt out so that any two of its rows meet in some part."""
    full = cells.groupBy("cell").count().where(F.col("count") > rows)
    full = full.select("cell", F.ceil(F.col("count") / rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.expr("sequence(0, parts - 1)"))
    dealt = cells.join(full, "cell", "left").select("cell", "fingerprint", own.alias("own"), F.explode(others).alias("o"))
    part = F.when(F.col("own").isNull(), 0).otherwise(F.least("own", "o") * 65536 + F.greatest("own", "o"))
    return dealt.select("cell", part.alias("part"), "fingerprint")


def _close_in_cells(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between close fingerprints of the same cell and part; rows come sorted by both.

    Linked fingerprints are reported once each, with the smallest one they are
    connected to, so a cell of n rows never gives more than n links.
    """
    left: pd.DataFrame | None = None
    for frame in frames:
        frame = frame if left is None else pd.concat([left, frame], ignore_index=True)
        last = (frame["cell"] == frame["cell"].iloc[-1]) & (frame["part"] == frame["part"].iloc[-1])
        left = frame[last]
        yield _links(frame[~last], max_bits)
    if left is not None:
        yield _links(left, max_bits)


def _links(frame: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    cell, part, bits = (frame[c].to_numpy() for c in ("cell", "part", "fingerprint"))
    first, a, b = np.arange(len(frame)), np.empty(0, np.int64), np.empty(0, np.int64)
    for apart in range(1, len(frame)):
        first = first[first < len(frame) - apart]
        first = first[(cell[first] == cell[first + apart]) & (part[first] == part[first + apart])]
        if not len(first):
            break
        close = first[np.bitwise_count((bits[first] ^ bits[first + apart]).view(np.uint64)) <= max_bits]
        a, b = np.concatenate([a, bits[close]]), np.concatenate([b, bits[close + apart]])
        if len(a) > 1_000_000:
            a, b = local_stars(a, b)
    a, b = local_stars(a, b)
    return pd.DataFrame({"node": a, "other": b})


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``node``, ``other``) that connect distinct fingerprints at most ``max_bits`` bits apart.

    The links connect exactly the fingerprints that a chain of close pairs
    connects; they don't list every close pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the grid finds fingerprints up to {MAX_BITS} bits apart")
    cells = _split_full_cells(_cells(fingerprints), cell_rows)
    return (
        cells.repartition("cell", "part")
        .sortWithinPartitions("cell", "part", "fingerprint")
        .mapInPandas(lambda frames: _close_in_cells(frames, max_bits), "node BIGINT, other BIGINT")
        .distinct()
    )


def near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = 4, max_bits: int = 4, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints at most
    ``max_bits`` bits apart reaches, itself included. Null and empty texts share the
    fingerprint zero and link like any other. Rows that repeat a ``doc_id`` each get
    a row; a null ``doc_id`` is grouped but never names a component.
    """
    prints = materialize(
        with_fingerprint(documents.select("doc_id", "text"), words=words).select("doc_id", "fingerprint"),
        spark,
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), spark, "distinct-prints")
    roots = connected(spark, close_fingerprints(distinct.select("fingerprint"), max_bits, cell_rows))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
