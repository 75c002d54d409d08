"""Small tables of literal values, built inside the JVM.

Fitted figures (coefficients, cross-validation scores, scaler statistics)
are a handful of numbers on the driver. Building their table from literal
columns avoids shipping Python rows through the Python-to-JVM data path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, rows: list[tuple], columns: list[tuple[str, str]]) -> DataFrame:
    """A DataFrame of ``rows``; ``columns`` lists (name, Spark SQL type) in order."""
    structs = [
        F.struct(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, columns)])
        for row in rows
    ]
    if not structs:
        schema = ", ".join(f"`{n}` {k}" for n, k in columns)
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
