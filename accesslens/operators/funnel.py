"""How far clients get through a sequence of steps within a time limit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def furthest_steps(events: DataFrame, steps: list[Column], minutes: int = 30) -> DataFrame:
    """Per client that took the first step: the furthest step reached, the start from which, and when.

    Each step counts if it comes strictly later than the one before, at most ``minutes``
    after the first; other requests may lie in between. Time is cut into slots of that
    length, so a sequence that starts in one slot ends in the next at the latest, and
    each slot is searched together with a copy of the one after it. A busy client is spread over its slots.

    From any step, the earliest next one leaves most time for those after it. So each
    instant keeps the times of the steps that follow from it, put together from the last step backwards.
    """
    length = minutes * 60 * 1_000_000
    flags = [F.coalesce(F.bool_or(step), F.lit(False)).alias(f"step{n}") for n, step in enumerate(steps)]
    instants = (
        events.where(F.col("create_date").isNotNull() & reduce(Column.__or__, steps))
        .groupBy("client_ip", F.unix_micros("create_date").alias("at"))
        .agg(*flags)
        .withColumn("slot", F.floor(F.col("at") / length))
    )
    found = instants.select("*", F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("start_slot"))
    later = Window.partitionBy("client_ip", "start_slot").orderBy("at").rangeBetween(1, length)
    found = found.withColumn("times", F.array("at"))
    for n in range(len(steps) - 1, 0, -1):
        following = F.min(F.when(F.col(f"step{n}"), F.col("times"))).over(later)
        found = found.withColumn("times", F.concat(F.array("at"), F.coalesce(following, F.array().cast("array<bigint>"))))
    starts = found.where("step0 AND slot = start_slot")
    reached = starts.withColumn("times", F.filter("times", lambda time: time <= F.col("at") + length))
    best = reached.groupBy("client_ip").agg(F.min(F.struct((-F.size("times")).alias("steps"), "at", "times")).alias("best"))
    return best.select(
        "client_ip",
        (-F.col("best.steps")).alias("furthest_step"),
        F.timestamp_micros("best.at").alias("started_at"),
        F.timestamp_micros(F.element_at("best.times", -1)).alias("reached_at"),
    )


def checkout_funnel(events: DataFrame) -> DataFrame:
    """How far each client got from the cart (1) to payment (2) and confirmation (3) within 30 minutes."""
    page = F.substring_index("req_url", "?", 1)
    return furthest_steps(events, [page.endswith(end) for end in ("/shop/cart", "/checkout/pay", "/checkout/confirm")])


def clients_by_step(funnel: DataFrame) -> DataFrame:
    """The number of clients that got to each step and no further."""
    return funnel.groupBy("furthest_step").agg(F.count("*").alias("clients"))
