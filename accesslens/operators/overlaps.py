"""Interval join: pairs of time spans that have an instant in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str], bin_minutes: int = 60) -> DataFrame:
    """Each pair of rows whose spans overlap, once; both ends belong to a span.

    Spans are entered in every time bin they touch and joined on the bin. A pair that shares
    several bins is kept in the first of them only. Column names must differ between the sides.
    """

    def binned(df: DataFrame, span: tuple[str, str], first: str) -> DataFrame:
        start, end = (F.floor(F.unix_seconds(column) / (60 * bin_minutes)) for column in span)
        return df.select("*", start.alias(first), F.explode(F.sequence(start, end)).alias("_bin"))

    both = binned(left, left_span, "_left").join(binned(right, right_span, "_right"), "_bin")
    meet = (F.col(left_span[0]) <= F.col(right_span[1])) & (F.col(right_span[0]) <= F.col(left_span[1]))
    return both.where((F.col("_bin") == F.greatest("_left", "_right")) & meet).drop("_bin", "_left", "_right")
