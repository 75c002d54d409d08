"""Visits reported once, as soon as they are over, while log lines stream in.

A visit is over when no line that is still in time can extend it. Lines are in time if
they arrive at most an hour after the hour they record, so the watermark follows the
delivery hour, not the clocks of the clients. Spark keeps the open visits and drops them once the
watermark has passed. Clients share their state in groups, since a call per client costs far more
than the work on its few visits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from accesslens.operators import parse as P
from accesslens.operators.quality import is_late
from accesslens.session import ensure_utc
from accesslens.streaming.lines import read_epochs, run_until_caught_up

_PIECES = "client_ip STRING, first BIGINT, last BIGINT, requests BIGINT, late BIGINT, batch_hour TIMESTAMP"
_FOUND = "client_ip STRING, first BIGINT, last BIGINT, requests BIGINT, late BIGINT"
_STATE = "client_ip ARRAY<STRING>, first ARRAY<BIGINT>, last ARRAY<BIGINT>, requests ARRAY<BIGINT>"
VISITS = "client_ip STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, requests BIGINT"
LATE = "client_ip STRING, late_lines BIGINT"

Visit = tuple[int, int, int]  # first and last time in microseconds, and requests


def joined_visits(pieces: list[Visit], gap: int) -> list[Visit]:
    """Pieces of visits put together where at most ``gap`` microseconds lie between them."""
    visits: list[Visit] = []
    for first, last, requests in sorted(pieces):
        if visits and first - visits[-1][1] <= gap:
            start, end, before = visits[-1]
            visits[-1] = (start, max(end, last), before + requests)
        else:
            visits.append((first, last, requests))
    return visits


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each client and minute as one row, so that a busy client sends few rows to its task."""
    for frame in frames:
        keys = ["client_ip", frame["at"] // 60_000_000, "late"]
        rows = frame.groupby(keys, sort=False).agg(
            first=("at", "min"), last=("at", "max"), requests=("at", "size"), batch_hour=("batch_hour", "max")
        )
        rows = rows.reset_index(["client_ip", "late"]).reset_index(drop=True)
        yield rows.assign(late=rows["requests"] * rows["late"], requests=rows["requests"] * ~rows["late"])


def _update(gap: int):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits: dict[str, list[Visit]] = defaultdict(list)
        for client, *visit in zip(*state.get, strict=True) if state.exists else ():
            visits[client].append(tuple(visit))
        late: dict[str, int] = defaultdict(int)
        for frame in frames:
            changed = set()
            columns = [frame[name].tolist() for name in ("client_ip", "first", "last", "requests", "late")]
            for client, first, last, requests, too_late in zip(*columns, strict=True):
                if requests:
                    visits[client].append((first, last, requests))
                    changed.add(client)
                elif too_late:
                    late[client] += too_late
            for client in changed:
                visits[client] = joined_visits(visits[client], gap)
        passed = state.getCurrentWatermarkMs()
        rows, still = [], []
        for client, found in visits.items():
            for visit in found:
                if visit[1] + gap < passed * 1000:
                    rows.append((client, *visit, 0))
                else:
                    still.append((client, *visit))
        if still:
            state.update(tuple(list(column) for column in zip(*still, strict=True)))
            state.setTimeoutTimestamp(max(passed, min(last for _, _, last, _ in still) // 1000 + gap // 1000) + 1)
        elif state.exists:
            state.remove()
        rows += [(client, None, None, 0, lines) for client, lines in late.items()]
        if rows:
            found = pd.DataFrame(rows, columns=["client_ip", "first", "last", "requests", "late"], dtype=object)
            yield found.astype({"first": "Int64", "last": "Int64", "requests": "int64", "late": "int64"})

    return update


def _times(first: str, last: str) -> list:
    return [F.timestamp_micros(first).alias("visit_start"), F.timestamp_micros(last).alias("visit_end")]


def report_finished_visits(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    gap_minutes: int = 30,
    state_partitions: int | None = None,
    client_groups: int = 2048,
) -> None:
    """Reads the lines that have arrived and writes each visit that is over to ``out/visits``.

    A visit ends after ``gap_minutes`` without a request of the client. Lines that came
    too late belong to no visit; their number per client goes to ``out/late``. Lines must come in
    ascending ``batch_hour``, in any order within it. ``checkpoint`` keeps the progress and the
    open visits: run the job again to go on from there, with the same ``client_groups``. A task holds
    the open visits of one such group of clients at a time.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    ensure_utc(spark)
    events = P.request_events(stream, keep=("batch_hour",)).where("create_date IS NOT NULL")
    lines = events.select("client_ip", F.unix_micros("create_date").alias("at"), is_late().alias("late"), "batch_hour")
    found = (
        lines.mapInPandas(_pieces, _PIECES)
        .withWatermark("batch_hour", "1 hour")
        .withColumn("clients", F.pmod(F.xxhash64("client_ip"), F.lit(client_groups)))
        .groupBy("clients")
        .applyInPandasWithState(_update(gap_minutes * 60_000_000), _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    outputs = {
        f"{out}/visits": lambda rows: rows.where("first IS NOT NULL").select("client_ip", *_times("first", "last"), "requests"),
        f"{out}/late": lambda rows: rows.where("late > 0").select("client_ip", F.col("late").alias("late_lines")),
    }
    run_until_caught_up(found, checkpoint, outputs, state_partitions=state_partitions)


def finished_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits reported so far."""
    return read_epochs(spark, f"{out}/visits", spark.createDataFrame([], VISITS).schema).drop("epoch")


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines per client that came too late to belong to a visit."""
    counts = read_epochs(spark, f"{out}/late", spark.createDataFrame([], LATE).schema)
    return counts.groupBy("client_ip").agg(F.sum("late_lines").alias("late_lines"))


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The visits not yet over, as the last completed micro-batch left them in the stream's state."""
    state = spark.read.format("statestore").load(checkpoint)
    kept = F.col("value.groupState")
    visits = F.arrays_zip(*[kept[name].alias(name) for name in ("client_ip", "first", "last", "requests")])
    found = state.select(F.inline(visits))
    return found.select("client_ip", *_times("first", "last"), "requests")
