"""Loading batches of raw lines into the parsed request store.

These jobs take paths: the store folder, and DataFrames of raw lines. The
store is the archive: files are appended (plain append, replays duplicate) or
upserted by landing file (replay-safe), and derived tables are recomputed
from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.fields import FIELD_NAMES

from accesslens.operators import parse as P
from accesslens.operators import reports as R
from accesslens.operators import sessions as S
from accesslens.session import ensure_utc, materialize, work_dir
from accesslens.sources import hour_tables
from accesslens.sources import store as ST
from accesslens.sources.tables import read_json_logs, read_store

SOURCE_COLUMNS = ("source_file", "batch_hour")


def parsed_batch(lines: DataFrame) -> DataFrame:
    """Raw lines as store rows: the line, its 17 fields, its file and delivery hour."""
    return P.parse_requests(lines, keep=SOURCE_COLUMNS)


def upsert_lines(
    spark: SparkSession, store_path: str, lines: DataFrame, load: str | None = None, counts_path: str | None = None
) -> list:
    """Replaces every landing file of the raw ``lines`` in the store, as ``upsert_files`` does.

    The lines are dealt out before they are parsed, since the fields double their size.
    """
    dealt = hour_tables.by_hour(lines.select("value", *SOURCE_COLUMNS))
    return ST.upsert_files(spark, store_path, parsed_batch(dealt), load=load, dealt=True, counts_path=counts_path)


def current_store(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """The store after upserting ``lines`` into ``archive``, as a lazy plan.

    Archive rows of files absent from ``lines`` plus every line parsed; the
    anti join on file names is the only shuffle of the archive.
    """
    files = lines.select("source_file").distinct()
    # The file list is one row per landing file; adaptive execution
    # broadcasts it once its measured size is known.
    kept = archive.select(*ST.STORE_COLUMNS).join(files, "source_file", "left_anti").select(*ST.STORE_COLUMNS)
    return kept.unionByName(parsed_batch(lines).select(*ST.STORE_COLUMNS))


def store_events(store: DataFrame) -> DataFrame:
    """Session events from stored fields (no re-parsing; NULL fields stay NULL)."""
    return P.stored_events(store, keep=SOURCE_COLUMNS)


def store_timeline(store: DataFrame) -> DataFrame:
    """The session timeline of a store, with ``source_file`` and ``batch_hour`` kept."""
    return S.session_timeline(store_events(store), extra=SOURCE_COLUMNS)


def dealt_timeline(store: DataFrame, first_seen: DataFrame) -> DataFrame:
    """The same timeline, dealt out by hour for writing; ``first_seen`` is a written table of clients.

    Times, URLs and elapsed times are found only after the rows have moved, so that they don't add to them.
    """
    moved = hour_tables.by_hour(S.join_client_summary(store.select(*ST.STORE_COLUMNS), first_seen, written=True))
    return S.timeline_rows(P.with_url(P.with_event_time(moved)), extra=SOURCE_COLUMNS)


TIMELINE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("value", *FIELD_NAMES)]
    + [
        T.StructField("min_date", T.TimestampType()),
        T.StructField("create_date", T.TimestampType()),
        T.StructField("req_url", T.StringType()),
        T.StructField("elapsed_sec", T.LongType()),
        T.StructField("elapsed_min", T.DoubleType()),
        T.StructField("elapsed_hr", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_hour", T.TimestampType()),
    ]
)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """A stored timeline written by ``refresh_timeline``."""
    return hour_tables.read(spark, path, TIMELINE_SCHEMA)


CLIENT_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("batch_hour", T.TimestampType()),
    ]
)


def _client_hours(events: DataFrame) -> DataFrame:
    """Each client's earliest valid time within each batch hour of the store."""
    return events.groupBy("client_ip", "batch_hour").agg(F.min("create_date").alias("first_seen"))


def _first_seen(client_hours: DataFrame) -> DataFrame:
    return client_hours.groupBy("client_ip").agg(F.min("first_seen").alias("first_seen"))


def refresh_timeline(
    spark: SparkSession, store_path: str, timeline_path: str, state_path: str, hours: list | None = None
) -> list | None:
    """Brings the stored timeline (partitioned by batch hour) up to date with the store.

    ``state_path`` keeps each client's earliest time per batch hour, a table
    far smaller than the store and partitioned the same way. After a batch
    (``hours`` just written to the store) only those hours of the store are
    read: their per-hour minima are rewritten, every client's first-seen
    time is taken from the small table, and the timeline is rewritten for
    the batch hours plus the hours of clients whose first-seen time moved (a
    late line, a replaced file). Other rows keep their elapsed times because
    their client's first-seen time did not change. Without ``hours``, or
    without previous state, everything is rebuilt. Returns the hours
    rewritten (None for a full rebuild).
    """
    ensure_utc(spark)
    store = read_store(spark, store_path)
    events = store_events(store)

    def read_state() -> DataFrame:
        return hour_tables.read(spark, state_path, CLIENT_HOURS_SCHEMA)

    incremental = (
        hours is not None and hour_tables.exists(spark, timeline_path) and hour_tables.exists(spark, state_path)
    )
    rewrite = None
    if incremental:
        before = materialize(_first_seen(read_state()), spark, "first-seen-before")
        batch = _client_hours(events.where(F.col("batch_hour").isin(hours)))
        hour_tables.replace_hours(spark, state_path, batch, hours)
        summary = materialize(_first_seen(read_state()), spark, "first-seen")
        moved = (
            summary.join(before.withColumnRenamed("first_seen", "_old"), "client_ip", "full_outer")
            .where(~F.col("first_seen").eqNullSafe(F.col("_old")))
            .select("client_ip")
        )
        moved_hours = read_state().join(moved, "client_ip", "left_semi").select("batch_hour").distinct()
        rewrite = sorted(set(hours) | {r[0] for r in moved_hours.collect()})
        store = store.where(F.col("batch_hour").isin(rewrite))
    else:
        hour_tables.replace_hours(spark, state_path, _client_hours(events))
        summary = materialize(_first_seen(read_state()), spark, "first-seen")
    hour_tables.replace_hours(spark, timeline_path, dealt_timeline(store, summary), rewrite, dealt=True)
    return rewrite


def seed_store(spark: SparkSession, path: str, archive: DataFrame) -> None:
    """Initialises a store at ``path`` from an archive table."""
    ST.write_store(archive, path)


def refresh_reports(spark: SparkSession, store_path: str, reports_path: str) -> None:
    """Recomputes the visitor and session-span reports over the whole store."""
    events = store_events(read_store(spark, store_path))
    ST.write_table(R.url_visitors(events), f"{reports_path}/url_visitor_counts")
    ST.write_table(R.client_spans(events), f"{reports_path}/client_session_spans")


def ingest_batch(spark: SparkSession, store_path: str, lines: DataFrame, reports_path: str | None = None) -> list:
    """One incremental load: upsert the batch's files, then refresh the reports.

    Replaying a batch rewrites the same partitions with the same rows.
    """
    ensure_utc(spark)
    hours = upsert_lines(spark, store_path, lines)
    if reports_path:
        refresh_reports(spark, store_path, reports_path)
    return hours


def batch_ledger(store_before: DataFrame, store_after: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per batch hour, in order: files, lines, parsed lines and store rows after that batch.

    ``delivered`` holds the ``file_counts`` of all batches. Rows are counted in the store
    as written, per file before they meet this table. After a batch the store holds the rows of untouched files, the new
    rows of this and earlier batches, and the old rows of files still to come.
    """
    batch = delivered.groupBy("batch_hour").agg(
        F.count("source_file").alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("parsed_lines").alias("parsed_lines"),
    )
    files = delivered.groupBy("source_file").agg(F.max("batch_hour").alias("_h"))

    def rows_by_batch(store: DataFrame, name: str) -> DataFrame:
        rows = store.groupBy("source_file").agg(F.count("*").alias("rows"))
        return rows.join(files, "source_file", "left").groupBy("_h").agg(F.sum("rows").alias(name))

    after = materialize(rows_by_batch(store_after, "new"), delivered.sparkSession, "rows-by-batch")
    untouched = after.where("_h IS NULL").agg(F.sum("new")).first()[0] or 0
    before = rows_by_batch(store_before, "old").where("_h IS NOT NULL")
    sizes = after.where("_h IS NOT NULL").join(before, "_h", "left").fillna(0, ["old"])
    # One row per batch hour: a small table, ordered in one task.
    so_far = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, 0)
    to_come = Window.orderBy("batch_hour").rowsBetween(1, Window.unboundedFollowing)
    total = F.lit(untouched) + F.sum("new").over(so_far) + F.coalesce(F.sum("old").over(to_come), F.lit(0))
    return batch.join(sizes.withColumnRenamed("_h", "batch_hour"), "batch_hour", "left").fillna(0, ["new", "old"]).select(
        "batch_hour", "files", "lines", "parsed_lines", total.cast("long").alias("store_rows")
    )


def backfill(spark: SparkSession, store_path: str, lines: DataFrame, reports_path: str | None = None) -> DataFrame:
    """Loads every batch hour of ``lines`` into the store in one job and reports each batch.

    A landing file belongs to one batch, so this leaves the store exactly as
    loading the hours one by one in ascending order would. Returns the ledger of
    ``batch_ledger``.
    """
    ensure_utc(spark)
    before = read_store(spark, store_path)
    counts = work_dir(spark, "file-counts")
    upsert_lines(spark, store_path, lines, counts_path=counts)
    delivered = spark.read.parquet(counts)
    ledger = materialize(batch_ledger(before, read_store(spark, store_path), delivered), spark, "ingest-ledger")
    if reports_path:
        refresh_reports(spark, store_path, reports_path)
    return ledger


def load_json_logs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Stores the JSON logs under ``folder`` at ``out/requests`` and copies bad lines to ``out/quarantine``; returns the store."""
    ST.write_table(read_json_logs(spark, folder), f"{out}/requests")
    stored = spark.read.parquet(f"{out}/requests")
    ST.write_table(stored.where("bad_line IS NOT NULL").select("bad_line", "source_file"), f"{out}/quarantine")
    return stored


def ingest_log_stream(spark: SparkSession, store_path: str, stream: DataFrame, checkpoint: str) -> None:
    """Upserts the files of a line stream that takes files whole, until it has caught up.

    Progress is kept in ``checkpoint``; a micro-batch that runs again after a stop
    replaces its own files once more.
    """
    ensure_utc(spark)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: upsert_lines(batch.sparkSession, store_path, batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def apply_retention(spark: SparkSession, store_path: str, keep: dt.timedelta, unused_for: dt.timedelta) -> DataFrame:
    """Takes rows out of the store whose delivery hour lies more than ``keep`` before the latest one.

    Files that nothing has used for ``unused_for`` are deleted as ``hour_tables.remove_unused`` says, those of
    replaced loads included. Returns the rows per delivery hour before and after; a second run changes nothing.
    """
    ensure_utc(spark)

    def sizes(name: str) -> DataFrame:
        counts = read_store(spark, store_path).groupBy("batch_hour").agg(F.count("*").alias(name))
        return materialize(counts, spark, "rows-by-hour")

    before = sizes("lines_before")
    latest = before.agg(F.max("batch_hour")).first()[0]
    if latest is not None:
        hour_tables.drop_hours_before(spark, store_path, latest - keep)
    after = sizes("lines_after").withColumnRenamed("batch_hour", "_hour")
    report = before.join(after, F.col("batch_hour").eqNullSafe(F.col("_hour")), "left")
    hour_tables.remove_unused(spark, store_path, unused_for)
    return report.select("batch_hour", "lines_before", F.coalesce("lines_after", F.lit(0)).alias("lines_after"))


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """One manifest row per file: the latest ``landed_at``, ties to the higher ``batch_id``."""
    key = F.struct("landed_at", "batch_id")
    cols = [c for c in manifest.columns if c != "source_file"]
    latest = manifest.groupBy("source_file").agg(F.max_by(F.struct(*cols), key).alias("m"))
    return latest.select("source_file", "m.*").select(*manifest.columns)


def normalized_status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def pending_files(manifest: DataFrame) -> DataFrame:
    """Files whose latest manifest row is 'landed' (any case, surrounding spaces ignored)."""
    return latest_manifest(manifest).where(normalized_status() == "landed")


def current_manifest(spark: SparkSession, store_path: str, manifest: DataFrame) -> DataFrame:
    """The landing manifest with the files that ``resume_pending`` loaded marked 'loaded', with their load time.

    The marks lie beside the store and count only if their load took effect.
    """
    loads = hour_tables.completed_loads(spark, store_path)
    marked = [load for load in loads if load.startswith(_RESUMED)]
    if not marked:
        return manifest
    marks = spark.read.schema(_MARKS).parquet(*[f"{store_path}/_loaded/{load}" for load in marked])
    marks = marks.groupBy("batch_id").agg(F.max("load_time").alias("_time"))
    return (
        manifest.join(marks, "batch_id", "left")
        .withColumn("status", F.when(F.col("_time").isNotNull(), "loaded").otherwise(F.col("status")))
        .withColumn("loaded_at", F.coalesce("_time", "loaded_at"))
        .select(*manifest.columns)
    )


_RESUMED = "resumed-"
_MARKS = "batch_id BIGINT, load_time TIMESTAMP"


def resume_pending(spark: SparkSession, store_path: str, manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Loads exactly the pending files into the store and marks them loaded.

    Returns one row per file loaded in this run. The marks are written before the
    load and take effect with it, in one step: after a stop a file is either
    loaded and marked, or neither (see ``current_manifest``).
    """
    ensure_utc(spark)
    pending = materialize(pending_files(current_manifest(spark, store_path, manifest)), spark, "pending-files")
    batch = lines.join(pending.select("source_file"), "source_file", "left_semi")
    counts = batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_loaded"))
    report = materialize(
        pending.join(counts, "source_file", "left")
        .select(
            "batch_id",
            "source_file",
            F.coalesce("lines_loaded", F.lit(0)).cast("long").alias("lines_loaded"),
            "declared_lines",
        )
        .withColumn("matches", F.col("lines_loaded") == F.col("declared_lines")),
        spark,
        "resume-report",
    )
    if not report.isEmpty():
        load = _RESUMED + hour_tables.new_load()
        marks = pending.select("batch_id", F.current_timestamp().alias("load_time"))
        marks.write.parquet(f"{store_path}/_loaded/{load}")
        upsert_lines(spark, store_path, batch, load)
    return report
