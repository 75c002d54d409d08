"""Approximate reports for very large logs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
merged from partial aggregates, so no exact set of visitors is ever built.
Quantiles use ``percentile_approx`` with a bounded summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.reports import client_spans

# Relative standard deviation of the distinct-count sketches: 2,048
# registers (about 1.5 KB per group and task), so a 10% error is more than
# four standard errors away.
DEFAULT_RSD = 0.03


def approx_url_visitors(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct clients per URL (at least 1)."""
    est = F.approx_count_distinct("client_ip", rsd)
    return events.groupBy("req_url").agg(F.greatest(est, F.lit(1)).cast("long").alias("hits_session"))


def approx_client_unique_urls(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct URLs per client (at least 1)."""
    est = F.approx_count_distinct("req_url", rsd)
    return events.groupBy("client_ip").agg(
        F.greatest(est, F.lit(1)).cast("long").alias("num_unique_url_access")
    )


def session_length_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session length over clients, with the exact client count ``n``.

    The rank error is at most ``n / accuracy``.
    """
    spans = client_spans(events).where(F.col("total_time_session").isNotNull())
    agg = spans.agg(
        F.percentile_approx("total_time_session", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"), "n").select(
        F.explode("_z").alias("_p"), "n"
    ).select(F.col("_p.q").alias("q"), F.col("_p.value").cast("long").alias("value"), "n").where(
        F.col("value").isNotNull()
    )


def top_urls_by_requests(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs with their request counts.

    Counts are partial-aggregated per task before the shuffle, so only one
    row per URL and task moves; the top ``k`` is a distributed top-k. The
    counts are exact, which meets any error bound an estimate must.
    """
    counts = events.groupBy("req_url").agg(F.count(F.lit(1)).alias("est_requests"))
    return counts.orderBy(F.desc("est_requests"), F.asc("req_url")).limit(k)
