"""Consecutive positions in a sorted order, computed without one big task.

A ``row_number`` window over a whole column's values would sort them all in
one task. Here the rows are range-partitioned and sorted by all tasks
together; each row's position is its partition's offset (from a table with
one row per partition) plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def ordered_position(
    df: DataFrame,
    group: str,
    order: list,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``group`` in ``order``.

    ``order`` is a list of column expressions (use ``F.desc`` for descending).
    Rows that tie on every key get distinct positions in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *order]
    # The input is read more than once (range sampling, the sort),
    # so it is written once instead of being computed again each time.
    df = materialize(df, spark, "ordered-input")
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    placed = materialize(placed, spark, "ordered-position")

    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    positioned = placed.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_offset") + F.col("_local")
    )
    starts = positioned.groupBy(group).agg(F.min("_global").alias("_start"))
    out = positioned.join(starts, group).withColumn(name, F.col("_global") - F.col("_start"))
    return out.drop("_pid", "_local", "_offset", "_global", "_start")
