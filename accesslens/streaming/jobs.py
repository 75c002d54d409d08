"""Continuous versions of the ingest and monitoring jobs.

Each function starts a stream over a landing folder, runs it until it has
caught up, and returns the current state of its output table. Aggregations
keep no watermark, because late lines must still count; their state is the
set of keys (cells, clients, URL visits), checkpointed with the progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.fields import epoch_seconds, line_matches
from accesslens.operators import parse as P
from accesslens.operators.load import minute_bucket
from accesslens.operators.quality import completeness_verdicts
from accesslens.plans.model_jobs import SavedModel, with_predictions
from accesslens.session import ensure_utc
from accesslens.sources.tables import STORE_SCHEMA
from accesslens.streaming.lines import latest_per_key, read_epochs, run_until_caught_up

SOURCE = ("source_file", "batch_hour")


def ingest_lines(
    spark: SparkSession, stream: DataFrame, store: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Parses arriving lines into ``store``; unmatched lines also go to ``quarantine``.

    Returns the store: one row per input row, with the line, its 17 fields,
    its file and delivery hour.
    """
    ensure_utc(spark)
    parsed = P.parse_requests(stream, keep=SOURCE).withColumn("_ok", F.col("time_created") != "")
    run_until_caught_up(
        parsed,
        checkpoint,
        {
            store: lambda b: b.drop("_ok"),
            quarantine: lambda b: b.where(~F.col("_ok")).select("value", *SOURCE),
        },
    )
    return read_epochs(spark, store, STORE_SCHEMA).drop("epoch")


def _update_table(
    spark, aggregated: DataFrame, keys: list[str], out: str, checkpoint: str, schema, state_partitions=None
) -> DataFrame:
    run_until_caught_up(
        aggregated, checkpoint, {out: lambda b: b}, output_mode="update", state_partitions=state_partitions
    )
    return latest_per_key(read_epochs(spark, out, schema), keys)


def minute_load(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Requests per (minute, URL) kept current as lines arrive, late lines included."""
    ensure_utc(spark)
    events = P.request_events(stream).where(F.col("create_date").isNotNull())
    counts = events.groupBy(minute_bucket("create_date").alias("create_ts"), "req_url").agg(
        F.count(F.lit(1)).alias("number_req")
    )
    schema = T.StructType(
        [
            T.StructField("create_ts", T.TimestampType()),
            T.StructField("req_url", T.StringType()),
            T.StructField("number_req", T.LongType()),
        ]
    )
    return _update_table(spark, counts, ["create_ts", "req_url"], out, checkpoint, schema, state_partitions)


def client_activity(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Each client's requests, first and last seen and session length, as lines arrive."""
    ensure_utc(spark)
    agg = P.request_events(stream).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("create_date").alias("first_seen"),
        F.max("create_date").alias("last_seen"),
    )
    schema = T.StructType(
        [
            T.StructField("client_ip", T.StringType()),
            T.StructField("requests", T.LongType()),
            T.StructField("first_seen", T.TimestampType()),
            T.StructField("last_seen", T.TimestampType()),
        ]
    )
    state = _update_table(spark, agg, ["client_ip"], out, checkpoint, schema, state_partitions)
    return state.where(F.col("first_seen").isNotNull()).withColumn(
        "total_time_session", epoch_seconds("last_seen") - epoch_seconds("first_seen")
    )


def url_visitors(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Exact distinct visitors per URL: each (client, URL) visit is kept once, then counted."""
    ensure_utc(spark)
    visits = P.request_events(stream).select("client_ip", "req_url").dropDuplicates(["client_ip", "req_url"])
    counts = visits.groupBy("req_url").agg(F.count(F.lit(1)).alias("hits_session"))
    schema = T.StructType(
        [T.StructField("req_url", T.StringType()), T.StructField("hits_session", T.LongType())]
    )
    return _update_table(spark, counts, ["req_url"], out, checkpoint, schema, state_partitions)


def parse_error_counts(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Lines and unparsed lines per landing file, as lines arrive."""
    counts = stream.groupBy("source_file").agg(
        F.min("batch_hour").alias("batch_hour"),
        F.count(F.lit(1)).alias("lines"),
        F.sum((~line_matches("value")).cast("long")).alias("unparsed_lines"),
    )
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("batch_hour", T.TimestampType()),
            T.StructField("lines", T.LongType()),
            T.StructField("unparsed_lines", T.LongType()),
        ]
    )
    return _update_table(spark, counts, ["source_file"], out, checkpoint, schema, state_partitions)


def file_completeness(
    spark: SparkSession, stream: DataFrame, manifest: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Delivered lines against the landing manifest, while both arrive as streams, in any order.

    Both streams feed one state per file: its lines so far and its latest manifest row. So
    neither has to wait for the other, and the report of a file changes with whatever arrives.
    """
    ensure_utc(spark)
    entry = F.struct("landed_at", "batch_id", "batch_hour", "status", "declared_lines")
    declared = manifest.select("source_file", entry.alias("entry"), F.lit(None).cast("timestamp").alias("line_hour"))
    lines = stream.select("source_file", F.lit(None).cast(declared.schema["entry"].dataType).alias("entry"), F.col("batch_hour").alias("line_hour"))
    files = declared.unionByName(lines).groupBy("source_file").agg(
        F.max("entry").alias("entry"),
        F.count("line_hour").alias("actual_lines"),
        F.min("line_hour").alias("first_hour"),
        F.max("line_hour").alias("last_hour"),
    )
    state = _update_table(spark, files, ["source_file"], out, checkpoint, files.schema, state_partitions)
    hours = state.agg(F.min("first_hour").alias("first"), F.max("last_hour").alias("last")).first()
    inside = state.where("entry IS NOT NULL").select("source_file", "entry.*", "actual_lines")
    return completeness_verdicts(inside.where(F.col("batch_hour").between(hours["first"], hours["last"])))


def score_lines(
    spark: SparkSession, stream: DataFrame, saved: dict[str, SavedModel], out: str, checkpoint: str
) -> DataFrame:
    """Adds the prediction of each saved model to every arriving line; ``saved`` maps column names to models."""
    ensure_utc(spark)
    scored = with_predictions(P.request_events(stream), saved).select("value", "client_ip", *saved)
    run_until_caught_up(scored, checkpoint, {out: lambda batch: batch})
    return read_epochs(spark, out, scored.schema).drop("epoch")
