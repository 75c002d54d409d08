"""Per-minute request load.

The series is one ``groupBy`` over (minute, URL) with partial aggregation;
its size follows the number of busy minute-URL cells, not the number of
requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.fields import epoch_seconds
from accesslens.session import materialize

# Start of the time index of the load series (UTC).
DEFAULT_ORIGIN = "2015-07-22T00:00:00Z"


def origin_epoch(origin: str) -> int:
    """Epoch seconds of an ISO-8601 origin; a bare date-time is taken as UTC."""
    t = dt.datetime.fromisoformat(origin.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def minute_bucket(ts: Column | str, clock: str = "24h") -> Column:
    """The minute of a timestamp, seconds dropped.

    With ``clock="12h"`` the hour is read on a 12-hour clock without AM/PM, so
    13:05 falls into 01:05 and 00:05 into 12:05 of the same day.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if clock == "24h":
        return F.date_trunc("minute", c)
    if clock != "12h":
        raise ValueError("clock must be '24h' or '12h'")
    hour12 = F.when(F.hour(c) % 12 == 0, 12).otherwise(F.hour(c) % 12)
    day = epoch_seconds(F.date_trunc("day", c))
    return F.timestamp_seconds(day + hour12 * 3600 + F.minute(c) * 60)


def minutes_since(ts: Column | str, origin: str = DEFAULT_ORIGIN) -> Column:
    """Minutes from ``origin`` to ``ts`` as a double."""
    return ((epoch_seconds(ts) - F.lit(origin_epoch(origin))) / 60).cast("double")


def minute_url_load(events: DataFrame, origin: str = DEFAULT_ORIGIN, clock: str = "24h") -> DataFrame:
    """Requests per (minute, URL) with the time index ``minutes`` and ``label`` = count.

    Rows without a valid time form cells with NULL ``create_ts``.
    """
    cells = (
        events.select(minute_bucket("create_date", clock).alias("create_ts"), "req_url")
        .groupBy("create_ts", "req_url")
        .agg(F.count(F.lit(1)).alias("number_req"))
    )
    return cells.withColumns(
        {"minutes": minutes_since("create_ts", origin), "label": F.col("number_req")}
    )


def dated_cells(series: DataFrame) -> DataFrame:
    """Series rows that have a minute."""
    return series.where(F.col("create_ts").isNotNull())


def minute_totals(series: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Total requests for every minute from the first to the last, zeros included.

    The per-minute sums (one row per busy minute) are written once; the
    minute grid is generated by ``spark.range`` across all tasks and
    left-joined to them.
    """
    spark = series.sparkSession
    per_minute = (
        dated_cells(series)
        .groupBy((epoch_seconds("create_ts") / 60).cast("long").alias("_m"))
        .agg(F.sum("number_req").alias("number_req"))
    )
    per_minute = materialize(per_minute, spark, "minute-sums")
    bounds = per_minute.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        grid = spark.range(0).withColumnRenamed("id", "_m")
    else:
        grid = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "_m")
    filled = grid.join(per_minute, "_m", "left")
    ts = F.timestamp_seconds(F.col("_m") * 60)
    return filled.select(
        ts.alias("create_ts"),
        F.coalesce(F.col("number_req"), F.lit(0)).cast("long").alias("number_req"),
        (F.coalesce(F.col("number_req"), F.lit(0)) / 60).cast("double").alias("requests_per_sec"),
        minutes_since(ts, origin).alias("minutes"),
    )


def forecast_backtest(totals: DataFrame) -> DataFrame:
    """Every minute from the third on with the forecast that the minutes before it give.

    ``totals`` are the gapless ``minute_totals``. The forecast continues the
    least-squares line through all earlier minutes. Running sums are taken within
    each day and added to the sums of the days before, so no task holds the series.
    """
    totals = materialize(totals.select("create_ts", "number_req"), totals.sparkSession, "minute-totals")
    start = totals.agg(F.min(epoch_seconds("create_ts"))).first()[0] or 0
    # Earlier minutes are numbered 0 to k - 1, so only the sums of y and of k * y have to be added up.
    k, y = F.col("k"), F.col("number_req").cast("decimal(38,0)")
    rows = totals.withColumn("k", ((epoch_seconds("create_ts") - start) / 60).cast("long")).withColumn("day", F.floor(k / 1440))
    per_day = rows.groupBy("day").agg(
        F.sum(y).alias("y"), F.sum(k * y).alias("ky"), F.max_by("number_req", "k").alias("last")
    )
    # One row per day.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "day",
        F.coalesce(F.sum("y").over(before), F.lit(0)).alias("y_before"),
        F.coalesce(F.sum("ky").over(before), F.lit(0)).alias("ky_before"),
        F.lag("last").over(Window.orderBy("day")).alias("last_before"),
    )
    of_day = Window.partitionBy("day").orderBy("k")
    earlier = of_day.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(per_day, "day").select(
        "create_ts",
        "number_req",
        k.cast("double").alias("k"),
        (F.col("y_before") + F.coalesce(F.sum(y).over(earlier), F.lit(0))).cast("double").alias("y"),
        (F.col("ky_before") + F.coalesce(F.sum(k * y).over(earlier), F.lit(0))).cast("double").alias("ky"),
        F.coalesce(F.lag("number_req").over(of_day), "last_before").alias("previous_req"),
    )
    slope = (F.col("ky") - (k - 1) / 2 * F.col("y")) / (k * (k * k - 1) / 12)
    return sums.where(k >= 2).select(
        "create_ts",
        "number_req",
        (F.col("y") / k + slope * (k + 1) / 2).alias("predicted_requests"),
        "previous_req",
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """MAE and RMSE of the line and of repeating the last minute, over all rows of ``forecast_backtest``."""
    forecasts = F.explode(
        F.array(
            F.struct(F.lit("line").alias("forecast"), F.col("predicted_requests").alias("value")),
            F.struct(F.lit("previous minute").alias("forecast"), F.col("previous_req").cast("double").alias("value")),
        )
    )
    error = F.col("number_req") - F.col("f.value")
    return (
        backtest.select("number_req", forecasts.alias("f"))
        .groupBy("f.forecast")
        .agg(F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.count("*").alias("rows"))
    )
