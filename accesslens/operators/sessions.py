"""Sessions: a client's whole history, from its first request to its last.

A session is every row of one ``client_ip`` string, with no inactivity
timeout. Per-client figures come from a ``groupBy`` (partial aggregation on
the map side, so one very busy client never lands whole in one task), and
per-row figures join that small summary back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.fields import FIELD_NAMES, epoch_seconds
from accesslens.operators.joins import sized_join

TIMELINE_COLUMNS = [
    "value",
    *FIELD_NAMES,
    "min_date",
    "create_date",
    "req_url",
    "elapsed_sec",
    "elapsed_min",
    "elapsed_hr",
]


def span_seconds(first: str = "first_seen", last: str = "last_seen"):
    """Whole seconds from ``first`` to ``last``, both cut to whole seconds first."""
    return epoch_seconds(last) - epoch_seconds(first)


def client_summary(events: DataFrame, unique_urls: bool = False) -> DataFrame:
    """One row per client: request count, first and last valid time, span and bad-time rows.

    With ``unique_urls`` it also counts the client's distinct URLs; Spark plans
    that as a two-level aggregate keyed first by (client, URL), so the work of
    one hot client spreads over many tasks.
    """
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.min("create_date").alias("first_seen"),
        F.max("create_date").alias("last_seen"),
        F.count("create_date").alias("valid_rows"),
        # Epoch seconds summed over a very busy client pass the 64-bit range
        # (a hundred billion rows of about 1.7e9 each), so the sum is exact decimal.
        F.sum(epoch_seconds("create_date").cast("decimal(38,0)")).alias("sum_epoch_sec"),
    ]
    if unique_urls:
        aggs.append(F.count_distinct("req_url").alias("num_unique_url_access"))
    summary = events.groupBy("client_ip").agg(*aggs)
    return summary.withColumn("total_time_session", span_seconds())


def join_client_summary(
    events: DataFrame,
    summary: DataFrame,
    written: bool = False,
) -> DataFrame:
    """Joins a per-client summary onto every event row (many-to-one, row count unchanged).

    The summary is written to the shared work folder first (unless
    ``written`` says it already is), so its size is known. A large one is joined
    by shuffle, where adaptive execution splits a hot client's partition.
    """
    return sized_join(
        events, summary, "client_ip", "left", written=written, name="client-summary"
    )


def with_elapsed(df: DataFrame) -> DataFrame:
    """Adds ``elapsed_sec`` since ``min_date`` and its rounded minutes and hours.

    Both times are cut to whole seconds before subtracting; minutes and hours
    are rounded half up and kept as doubles. NULL where ``create_date`` is NULL.
    """
    sec = epoch_seconds("create_date") - epoch_seconds("min_date")
    return df.withColumn("elapsed_sec", sec).withColumns(
        {
            "elapsed_min": F.round(F.col("elapsed_sec") / 60).cast("double"),
            "elapsed_hr": F.round(F.col("elapsed_sec") / 3600).cast("double"),
        }
    )


def session_timeline(
    events: DataFrame,
    summary: DataFrame | None = None,
    extra: tuple[str, ...] = (),
    written: bool = False,
    keep_unparsed: bool = True,
) -> DataFrame:
    """Every request with its client's first-seen time ``min_date`` and the elapsed time since.

    ``events`` come from ``request_events``. Pass a ``summary`` from
    ``client_summary`` to carry more per-client columns through the same
    single join; ``extra`` names them (and any other event columns) to keep
    after the 24 timeline columns. ``written`` marks a summary that is
    already a written table. Lines without the log layout stay in the
    timeline as client '' with NULL times unless ``keep_unparsed`` is false.
    """
    if not keep_unparsed:
        events = events.where(F.col("time_created") != "")
    summary = summary if summary is not None else client_summary(events)
    return timeline_rows(join_client_summary(events, summary, written=written), extra)


def timeline_rows(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The timeline of events that already have their client's ``first_seen``."""
    return with_elapsed(joined.withColumn("min_date", F.col("first_seen"))).select(*TIMELINE_COLUMNS, *extra)


def ordered_timeline(timeline: DataFrame) -> DataFrame:
    """The timeline sorted by client and then by the time string (a distributed range sort).

    The line itself breaks ties, so unparsed lines, which have neither, spread over many tasks.
    """
    return timeline.orderBy("client_ip", "time_created", "value")


def client_features(events: DataFrame) -> DataFrame:
    """Every timeline row with the client's distinct-URL count and session length.

    One summary (first seen, distinct URLs, span) and one join give all three
    per-client values, so the rows are shuffled at most once.
    """
    summary = client_summary(events, unique_urls=True)
    return session_timeline(
        events,
        summary,
        extra=("num_unique_url_access", "total_time_session"),
    )


def active_minutes(events: DataFrame, keys: list[str], gap_minutes: int, number: str) -> DataFrame:
    """The minutes in which each key has rows, with the ``number`` of the series they belong to.

    A series ends after ``gap_minutes`` without a row of its key. Each minute has its first and
    last time (``_first``, ``_last``) and its rows (``_n``).
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    minutes = (
        events.where(F.col("create_date").isNotNull())
        .groupBy(*keys, F.date_trunc("minute", "create_date").alias("_minute"))
        .agg(
            F.min("create_date").alias("_first"),
            F.max("create_date").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("_minute")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(w))
    new = F.when(gap.isNull() | (gap > gap_minutes * 60 * 1_000_000), 1).otherwise(0)
    return (
        minutes.withColumn("_new", new)
        .withColumn(number, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_new")
    )


def gap_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions that end after ``gap_minutes`` without a request from the client.

    Two requests at most ``gap_minutes`` apart belong to the same session. The
    ordered scan runs over each client's active minutes, not its requests:
    requests within one minute can never be split by a gap of a minute or
    more, so each client contributes at most one row per minute it was
    active. A client with a third of all requests still has at most 1,440
    rows per day in that window.

    One row per session: client, start, end, requests and duration in whole seconds.
    """
    sessions = active_minutes(events, ["client_ip"], gap_minutes, "session_no").groupBy("client_ip", "session_no").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"),
    )
    return sessions.select(
        "client_ip",
        F.col("session_no").cast("long").alias("session_no"),
        "session_start",
        "session_end",
        "requests",
        span_seconds("session_start", "session_end").alias("duration_sec"),
    )


def url_transitions(events: DataFrame, bucket: str = "minute") -> DataFrame:
    """How often each client went from one URL to the next, in time order.

    Requests are ordered by time, then by line. Pairs inside one time bucket
    come from a window over that client-bucket; a pair that crosses buckets
    joins the last request of one active bucket to the first of the next,
    from a window over the client's active buckets. Neither window holds a
    client's whole history, so one very busy client is spread over its
    buckets; ``bucket`` ('second', 'minute' or 'hour') trades the size of
    the first window against the length of the second. The result does not
    depend on it.

    One row per (client, from_url, to_url) with the number of transitions.
    """
    if bucket not in ("second", "minute", "hour"):
        raise ValueError("bucket must be 'second', 'minute' or 'hour'")
    order = F.struct("create_date", "value")
    valid = events.where(F.col("create_date").isNotNull()).select(
        "client_ip", "req_url", "create_date", "value", F.date_trunc(bucket, "create_date").alias("_bucket")
    )
    in_bucket = Window.partitionBy("client_ip", "_bucket").orderBy("create_date", "value")
    inner = (
        valid.withColumn("from_url", F.lag("req_url").over(in_bucket))
        .where(F.col("from_url").isNotNull())
        .select("client_ip", "from_url", F.col("req_url").alias("to_url"))
    )
    ends = valid.groupBy("client_ip", "_bucket").agg(
        F.min_by("req_url", order).alias("_first"), F.max_by("req_url", order).alias("_last")
    )
    across = Window.partitionBy("client_ip").orderBy("_bucket")
    boundary = (
        ends.withColumn("from_url", F.lag("_last").over(across))
        .where(F.col("from_url").isNotNull())
        .select("client_ip", "from_url", F.col("_first").alias("to_url"))
    )
    return (
        inner.unionByName(boundary)
        .groupBy("client_ip", "from_url", "to_url")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
