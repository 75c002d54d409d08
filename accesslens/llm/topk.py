"""Exact top-k search by inner product, without an index.

Every query is scored against every candidate, but no task keeps or sorts all
scores of a query. A first pass counts scores in wide ranges of values and so
locates the range that holds each query's k-th highest score. A second pass counts
the single values of that range alone, which gives the score itself. A last pass
returns the candidates above it, and of those that equal it the smallest ids.

Queries and candidates meet as blocks of vectors. Every pair of their partitions is a
task of its own, so blocks are read where they are needed and none passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

BLOCK_ROWS = 2048
# The first pass counts scores in ranges of 2**RANGE_BITS values.
RANGE_BITS = 12
_LOWEST, _HIGHEST = -(2**62), 2**62
_STATE = ("low", "high", "need")


def _pack(frames: Iterator[pd.DataFrame], scale: float) -> Iterator[pd.DataFrame]:
    """Blocks of rows as arrays: floor(scale * x) of all vectors, ids and the other columns."""
    for frame in frames:
        for block, rows in zip(frame["block"], frame["rows"], strict=True):
            vectors = [np.floor(np.asarray(row["vector"], np.float64) * scale) for row in rows]
            matrix = np.zeros((len(rows), max(map(len, vectors))))
            for line, vector in zip(matrix, vectors, strict=True):
                line[: len(vector)] = vector
            packed = {"block": [block], "vectors": [matrix.tobytes()]}
            for name in ("vec_id", *_STATE):
                packed[name] = [np.array([row[name] for row in rows], np.int64).tobytes()]
            yield pd.DataFrame(packed)


def _blocks(vectors: DataFrame, count: int, scale: float) -> DataFrame:
    """Vectors in ``count`` blocks by a hash of the id, so that equal vectors spread over all of them."""
    block = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(count)).cast("int")
    return (
        vectors.groupBy(block.alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector", *_STATE)).alias("rows"))
        .mapInPandas(
            lambda frames: _pack(frames, scale),
            "block INT, vectors BINARY, vec_id BINARY, low BINARY, high BINARY, need BINARY",
        )
    )


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; missing components count as zero."""
    width = min(queries.shape[1], candidates.shape[1])
    a, b = queries[:, :width], candidates[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0**53:
        return (a @ b.T).astype(np.int64)  # every partial sum is a whole number that a double holds
    return a.astype(np.int64) @ b.astype(np.int64).T


def _highest(scores: np.ndarray, ids: np.ndarray, bits: int, k: int) -> pd.DataFrame:
    """How many of a block's highest scores fall in each range of 2**bits values, by query."""
    k = min(k, scores.shape[1])
    top = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k :]
    row, column = np.nonzero(top > _LOWEST)
    found = pd.DataFrame({"vec_id": ids[row], "span": top[row, column] >> bits})
    return found.groupby(["vec_id", "span"], as_index=False).size()


def _chosen(scores: np.ndarray, low: np.ndarray, need: np.ndarray, ids: np.ndarray, others: np.ndarray) -> pd.DataFrame:
    """A block's scores above ``low``, and of those that equal it the ``need`` smallest ids."""
    equal = scores == low[:, None]
    row, column = np.nonzero((scores > low[:, None]) | (equal & (equal.cumsum(1) <= need[:, None])))
    return pd.DataFrame({"query_id": ids[row], "vec_id": others[column], "score": scores[row, column]})


def _against_all(
    queries: DataFrame, candidates: DataFrame, schema: str, found: Callable[..., pd.DataFrame]
) -> DataFrame:
    """``found`` of the scores of every pair of a query block and a candidate block."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                ids, others, low, high, need = (
                    np.frombuffer(x, np.int64) for x in (pair.vec_id, pair.other_id, pair.low, pair.high, pair.need)
                )
                given = np.frombuffer(pair.others).reshape(len(others), -1)
                order = np.argsort(others)
                scores = _scores(np.frombuffer(pair.vectors).reshape(len(ids), -1), given[order])
                others, first = np.unique(others[order], return_index=True)
                if len(first) < len(order):  # all rows of an id are in one block
                    scores = np.maximum.reduceat(scores, first, axis=1)
                scores[(ids[:, None] == others) | (scores < low[:, None]) | (scores >= high[:, None])] = _LOWEST
                yield found(scores, low, need, ids, others)

    # A broadcast would hold all blocks of one side on the driver, as large as they may be.
    return queries.crossJoin(candidates.hint("shuffle_replicate_nl")).mapInPandas(score, schema)


def top_k(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` candidates with the highest score for each query, all if there are fewer.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, an array of numbers.
    The score is the inner product of floor(``scale`` * x). A query is not its own
    candidate. Rows without an id, and vectors that are null or hold a null, an
    infinity or a NaN, take no part; missing components of a shorter vector count as
    zero. Equal scores are ranked by the smaller id. Candidate rows that share an id
    are one candidate, with the highest of their scores; of query rows that share an id
    the smallest vector is searched for. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd)

    def state(low, high, need) -> list:
        return [c.cast("bigint").alias(name) for name, c in zip(_STATE, (low, high, need), strict=True)]

    given = usable(vectors).select("*", *state(F.lit(0), F.lit(0), F.lit(0)))
    blocks = -(-max(1, given.count()) // block_rows)
    candidates = materialize(
        _blocks(given, blocks, scale).selectExpr("vectors AS others", "vec_id AS other_id"), spark, "vectors"
    )
    asked = materialize(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), spark, "queries")
    query_blocks = -(-max(1, asked.count()) // block_rows)

    def against_all(sought: DataFrame, schema: str, found: Callable[..., pd.DataFrame]) -> DataFrame:
        packed = materialize(_blocks(sought, query_blocks, scale).drop("block"), spark, "query-blocks")
        return _against_all(packed, candidates, schema, found)

    down = Window.partitionBy("vec_id").orderBy(F.desc("span"))
    sought = asked.select("*", *state(F.lit(_LOWEST + 1), F.lit(_HIGHEST), F.lit(k)))
    for bits in (RANGE_BITS, 0):
        counts = against_all(
            sought,
            "vec_id BIGINT, span BIGINT, size BIGINT",
            lambda scores, low, need, ids, others, bits=bits: _highest(scores, ids, bits, k),
        )
        reached = (
            counts.groupBy("vec_id", "span")
            .agg(F.sum("size").alias("size"))
            .withColumn("through", F.sum("size").over(down))
            .join(sought.select("vec_id", "need"), "vec_id")
            .where("through - size < need")  # down to the range that holds the last one needed
            .groupBy("vec_id")
            .agg(F.min_by(F.struct("span", (F.col("need") - F.col("through") + F.col("size")).alias("rest")), "span").alias("at"))
        )
        low = F.col("at.span") * (1 << bits)
        sought = materialize(
            asked.join(reached, "vec_id").select(
                "vec_id", "vector", *state(low, low + (1 << bits) if bits else F.lit(_HIGHEST), F.col("at.rest"))
            ),
            spark,
            "sought-scores",
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        against_all(sought, "query_id BIGINT, vec_id BIGINT, score BIGINT", _chosen)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
