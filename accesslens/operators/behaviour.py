"""What clients do over time: bursts, returning visitors and the first minutes of a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.fields import to_double
from accesslens.operators import sessions as S
from accesslens.session import materialize


def peak_rate(events: DataFrame, seconds: int = 60) -> DataFrame:
    """Per client, the most requests within any ``seconds`` seconds, and the earliest start of such a burst.

    Time is cut into slots of ``seconds``. A burst that starts in one slot ends in
    the next at the latest, so each slot is searched together with a copy of the
    one after it. A busy client is spread over its slots.
    """
    length = seconds * 1_000_000
    instants = (
        events.where("create_date IS NOT NULL")
        .groupBy("client_ip", F.unix_micros("create_date").alias("at"))
        .agg(F.count("*").alias("n"))
        .withColumn("slot", F.floor(F.col("at") / length))
    )
    # Slots are whole numbers, so the copy for the slot before is told apart by its own time.
    spread = instants.select("client_ip", "at", "n", "slot", F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("start_slot"))
    within = Window.partitionBy("client_ip", "start_slot").orderBy("at").rangeBetween(0, length - 1)
    bursts = spread.withColumn("burst", F.sum("n").over(within)).where("slot = start_slot")
    best = bursts.groupBy("client_ip").agg(F.max(F.struct("burst", (-F.col("at")).alias("before"))).alias("best"))
    return best.select(
        "client_ip",
        F.col("best.burst").alias("peak_requests"),
        F.timestamp_micros(-F.col("best.before")).alias("peak_start"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """How many of the clients first seen on a day came back on each later day.

    One row per first day and number of days since, if any client was active then.
    Requests are reduced to the days of each client before anything else.
    """
    days = (
        events.where("create_date IS NOT NULL")
        .groupBy("client_ip")
        .agg(F.collect_set(F.to_date("create_date")).alias("days"))
        .select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    )
    active = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(
        F.count("*").alias("active_clients")
    )
    # Every client is active on its own first day.
    first = F.max(F.when(F.col("day_offset") == 0, F.col("active_clients"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_clients", first).select(
        "cohort_day",
        "day_offset",
        "cohort_clients",
        "active_clients",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retained_share"),
    )


EARLY_FEATURES = ["early_requests", "early_urls", "early_seconds", "early_bytes"]


def early_activity(events: DataFrame, seconds: int = 600) -> DataFrame:
    """Per client, what it did in its first ``seconds`` seconds, and its whole session length and distinct URLs.

    Only the early requests are kept after the first-seen times are joined. They are
    written before they are grouped, which lets adaptive execution split a busy
    client's share of the join.
    """
    spark = events.sparkSession
    summary = materialize(S.client_summary(events, unique_urls=True), spark, "client-summary")
    rows = events.where("create_date IS NOT NULL").select("client_ip", "create_date", "req_url", "sent_bytes")
    joined = S.join_client_summary(rows, summary.select("client_ip", "first_seen"), written=True)
    early = S.with_elapsed(joined.withColumnRenamed("first_seen", "min_date")).where(F.col("elapsed_sec") <= seconds)
    early = materialize(early.select("client_ip", "req_url", "elapsed_sec", "sent_bytes"), spark, "early-requests")
    figures = early.groupBy("client_ip").agg(
        F.count("*").cast("double").alias("early_requests"),
        F.count_distinct("req_url").cast("double").alias("early_urls"),
        F.max("elapsed_sec").cast("double").alias("early_seconds"),
        F.sum(F.coalesce(to_double("sent_bytes"), F.lit(0.0))).alias("early_bytes"),
    )
    return figures.join(summary, "client_ip").select(
        "client_ip", *EARLY_FEATURES, "total_time_session", "num_unique_url_access"
    )
