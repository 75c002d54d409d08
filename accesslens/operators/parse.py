"""Turning raw lines into request rows.

All parsing is one projection over the scan: no shuffle, pipelined with the
Parquet or text reader in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import (
    FIELD_NAMES,
    event_time,
    field_columns,
    request_part,
    with_cut_line,
)


def parse_requests(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value`` and the 17 fields as strings, plus the ``keep`` columns.

    A line that does not have the whole 17-field layout gets '' in every
    field. Values are copied byte for byte. One row per input row.
    """
    staged = with_cut_line(lines.select("value", *keep))
    # The fields come out of a one-row generator. A filter on a parsed field
    # cannot be pushed below a generator's output, so the line is matched
    # once, after any repartitioning, instead of again inside the filter.
    fields = F.inline(F.array(F.struct(*field_columns())))
    return staged.select("value", fields, *keep).select("value", *FIELD_NAMES, *keep)


def with_request_parts(requests: DataFrame) -> DataFrame:
    """Adds ``method``, ``req_url`` and ``protocol`` from a three-token request, else ''."""
    return requests.withColumns(
        {
            "method": request_part("request", 1),
            "req_url": request_part("request", 2),
            "protocol": request_part("request", 3),
        }
    )


def with_url(requests: DataFrame) -> DataFrame:
    """Adds ``req_url``: the middle of exactly three request tokens, else ''."""
    return requests.withColumn("req_url", request_part("request", 2))


def with_event_time(requests: DataFrame) -> DataFrame:
    """Adds ``create_date``: the time field as a UTC timestamp, NULL when not a real instant."""
    return requests.withColumn("create_date", event_time("time_created"))


def request_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed requests with ``create_date`` and ``req_url``: the input of every session report."""
    return with_url(with_event_time(parse_requests(lines, keep)))


def stored_events(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same event rows from a store of already-parsed fields (NULL fields stay NULL)."""
    cols = ["value", *FIELD_NAMES, *keep]
    return with_url(with_event_time(store.select(*cols)))


def time_field_check(requests: DataFrame) -> DataFrame:
    """``value``, ``time_created``, ``create_date`` and ``valid_time`` for each row."""
    return with_event_time(requests).select(
        "value", "time_created", "create_date", F.col("create_date").isNotNull().alias("valid_time")
    )
