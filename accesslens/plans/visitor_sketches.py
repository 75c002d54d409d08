"""Distinct visitors per URL for any range of hours, from stored sketches.

For every delivery hour the table keeps one HyperLogLog sketch per URL and hour of request.
Sketches of several hours merge into one that counts a returning visitor once, so
a report over weeks reads no log lines. After a load only the delivery hours that it
touched are computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import parse as P
from accesslens.session import ensure_utc
from accesslens.sources import hour_tables
from accesslens.sources.tables import read_store

_SCHEMA = "req_url STRING, hour TIMESTAMP, visitors BINARY, batch_hour TIMESTAMP"
# 2**12 registers: a relative standard error of 1.6%.
_REGISTER_BITS = 12


def refresh_sketches(spark: SparkSession, store: str, sketches: str, hours: list | None = None) -> None:
    """Brings the sketches up to date with the request store: those of delivery ``hours``, or all."""
    ensure_utc(spark)
    events = P.stored_events(read_store(spark, store), keep=("batch_hour",)).where("create_date IS NOT NULL")
    if hours is not None:
        known = F.col("batch_hour").isin([hour for hour in hours if hour is not None])
        events = events.where(F.coalesce(known, F.lit(None in hours)))
    # Clients go in as hashes, since a sketch passes over empty texts.
    visitors = F.hll_sketch_agg(F.xxhash64("client_ip"), F.lit(_REGISTER_BITS)).alias("visitors")
    hour = F.date_trunc("hour", "create_date").alias("hour")
    hour_tables.replace_hours(spark, sketches, events.groupBy("req_url", hour, "batch_hour").agg(visitors), hours)


def read_sketches(spark: SparkSession, sketches: str) -> DataFrame:
    """The stored sketches: ``req_url``, ``hour``, ``visitors`` and ``batch_hour``."""
    return hour_tables.read(spark, sketches, spark.createDataFrame([], _SCHEMA).schema)


def _visitors() -> Column:
    return F.greatest(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(1)).cast("bigint")


def visitors_between(spark: SparkSession, sketches: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Estimated distinct visitors per URL from the hour of ``start`` up to, but without, that of ``end``."""
    inside = read_sketches(spark, sketches).where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return inside.groupBy("req_url").agg(_visitors().alias("visitors"))


def rolling_visitors(spark: SparkSession, sketches: str, days: int = 7) -> DataFrame:
    """For each day with requests, the estimated distinct visitors of each URL in the ``days`` days that end with it."""
    stored = read_sketches(spark, sketches)
    seen = stored.select(F.to_date("hour").alias("day")).distinct()
    daily = stored.groupBy("req_url", F.to_date("hour").alias("of_day")).agg(F.hll_union_agg("visitors").alias("visitors"))
    counted = daily.select("req_url", "visitors", F.explode(F.sequence("of_day", F.date_add("of_day", days - 1))).alias("day"))
    return counted.join(seen, "day").groupBy("day", "req_url").agg(_visitors().alias(f"visitors_{days}d"))
