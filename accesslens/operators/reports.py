"""Session and visitor reports.

Each report is computed from request events and per-client aggregates, not
from the per-row timeline, so none of them needs the row-level join: an
average of per-row offsets is the sum of per-client offset sums over the row
count, and a client's largest offset is its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.fields import epoch_seconds
from accesslens.operators.sessions import client_summary


def mean_elapsed(events: DataFrame) -> DataFrame:
    """Mean seconds since first seen, over requests with a valid time (busy clients weigh more)."""
    return mean_elapsed_of(client_summary(events))


def mean_elapsed_of(summary: DataFrame) -> DataFrame:
    """``mean_elapsed`` from a per-client summary.

    Per client, the offsets sum to ``sum(epoch) - n * epoch(first)``; the mean
    is the total over clients divided by the number of valid rows.
    """
    first = epoch_seconds("first_seen").cast("decimal(38,0)")
    per_client = summary.select(
        (F.col("sum_epoch_sec") - F.col("valid_rows").cast("decimal(38,0)") * first).alias("offsets"),
        "valid_rows",
    )
    return per_client.agg(
        F.try_divide(F.sum("offsets").cast("double"), F.sum("valid_rows")).alias("avg_elapsed_sec")
    )


def client_url_pairs(events: DataFrame) -> DataFrame:
    """Each (client, URL) pair once."""
    return events.select("client_ip", "req_url").distinct()


def url_visitors(events: DataFrame) -> DataFrame:
    """Exact number of distinct clients per URL (``hits_session``)."""
    return events.groupBy("req_url").agg(F.count_distinct("client_ip").alias("hits_session"))


def client_unique_urls(events: DataFrame) -> DataFrame:
    """Exact number of distinct URLs per client (``num_unique_url_access``)."""
    return events.groupBy("client_ip").agg(F.count_distinct("req_url").alias("num_unique_url_access"))


def top_k(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    ``k`` rows), so only ``k`` rows per task ever meet in one place.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_urls(visitors: DataFrame, k: int = 3) -> DataFrame:
    """URLs by distinct visitors, descending, ties by URL; ``rank`` 1..k."""
    ranked = top_k(visitors, k, [F.desc("hits_session"), F.asc("req_url")])
    return ranked.select("rank", "req_url", "hits_session").orderBy("rank")


def client_spans(events: DataFrame) -> DataFrame:
    """Each client's session length: whole seconds from its first to its last valid request."""
    return client_summary(events).select("client_ip", "total_time_session")


def long_clients(events: DataFrame, hours: float = 18) -> DataFrame:
    """Clients with a request more than ``hours`` rounded hours after their first.

    A client's largest rounded-hour offset is its rounded span, so this is a
    filter on the per-client summary.
    """
    return long_clients_of(client_summary(events), hours)


def long_clients_of(summary: DataFrame, hours: float = 18) -> DataFrame:
    """``long_clients`` from a per-client summary."""
    return summary.where(F.round(F.col("total_time_session") / 3600) > hours).select("client_ip")


def mean_session_length(events: DataFrame) -> DataFrame:
    """Mean session length with each client counted once, and how many sessions that is."""
    return client_spans(events).agg(
        F.avg("total_time_session").cast("double").alias("avg_session_sec"),
        F.count("total_time_session").alias("sessions"),
    )


def longest_sessions(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the longest sessions, ties by client; ``rank`` 1..k."""
    spans = client_spans(events).where(F.col("total_time_session").isNotNull())
    ranked = top_k(spans, k, [F.desc("total_time_session"), F.asc("client_ip")])
    return ranked.select("rank", "client_ip", "total_time_session").orderBy("rank")


def client_profile(events: DataFrame) -> DataFrame:
    """One row per client: requests, distinct URLs, first and last seen, span, bad-time rows."""
    summary = client_summary(events, unique_urls=True)
    return summary.select(
        "client_ip",
        "requests",
        "num_unique_url_access",
        "first_seen",
        "last_seen",
        "total_time_session",
        (F.col("requests") - F.col("valid_rows")).alias("bad_time_rows"),
    )
