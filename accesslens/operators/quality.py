"""Data-quality reports over delivered lines, the archive and the manifest.

All of them are grouped aggregates with partial aggregation; distinct counts
are two-level aggregates keyed by (group, value), so a large file or a
frequent line spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import FIELD_NAMES, event_time, field_columns, line_matches, with_cut_line
from accesslens.session import materialize


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (file, line) that lacks the 17-field layout, with its count and a reason.

    ``reason`` is 'empty' for an empty line, 'no_backend' when the fourth
    space-separated token is '-', else 'layout'.
    """
    bad = lines.where(~line_matches("value"))
    grouped = bad.groupBy("source_file", "value").agg(
        F.min("batch_hour").alias("batch_hour"), F.count(F.lit(1)).alias("occurrences")
    )
    reason = (
        F.when(F.col("value") == "", "empty")
        .when(F.get(F.split("value", " ", -1), 3) == "-", "no_backend")
        .otherwise("layout")
    )
    return grouped.select("source_file", "value", "batch_hour", "occurrences", reason.alias("reason"))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, parsed, unparsed, repeated and bad-time lines.

    Repeats are counted on SHA-256 digests, so the text of the lines isn't shuffled.
    """
    flagged = lines.select(
        "source_file",
        "batch_hour",
        F.unhex(F.sha2("value", 256)).alias("_line"),
        line_matches().alias("parsed"),
        F.substring_index("value", " ", 1).alias("time_created"),
    )
    bad_time = F.col("parsed") & event_time("time_created").isNull()
    per_file = flagged.groupBy("source_file").agg(
        F.min("batch_hour").alias("batch_hour"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("parsed").cast("long")).alias("parsed_lines"),
        F.count_distinct("_line").alias("_distinct"),
        F.sum(bad_time.cast("long")).alias("bad_time_lines"),
    )
    return per_file.select(
        "source_file",
        "batch_hour",
        "lines",
        "parsed_lines",
        (F.col("lines") - F.col("parsed_lines")).alias("unparsed_lines"),
        (F.col("lines") - F.col("_distinct")).alias("repeated_lines"),
        "bad_time_lines",
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line values delivered two or more times, with copies and the number of files.

    Lines are counted by their SHA-256 digests; only the text of repeated ones is shuffled.
    """
    marked = lines.select("value", "source_file", F.unhex(F.sha2("value", 256)).alias("_line"))
    counts = marked.groupBy("_line").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
    repeated = materialize(counts.where(F.col("copies") >= 2), lines.sparkSession, "repeated-lines")
    return marked.join(repeated, "_line").groupBy("_line").agg(
        F.any_value("value").alias("value"), F.any_value("copies").alias("copies"), F.any_value("files").alias("files")
    ).drop("_line")


def _delay() -> Column:
    """Seconds from the hour that a line records to the hour of its delivery."""
    return F.unix_seconds("batch_hour") - F.unix_seconds(F.date_trunc("hour", F.col("create_date")))


def is_late() -> Column:
    """Whether a line was delivered more than one hour after the hour it records."""
    return _delay() > 3600


def late_lines(events: DataFrame) -> DataFrame:
    """Rows delivered more than one hour after the hour they record, with the delay in hours."""
    return events.where(F.col("create_date").isNotNull() & is_late()).select(
        "source_file", "batch_hour", "value", "create_date", F.floor(_delay() / 3600).cast("long").alias("delay_hours")
    )


def archive_parse_check(archive: DataFrame) -> DataFrame:
    """Per stored file and hour: rows, rows whose fields differ from a re-parse, rows with NULL fields."""
    reparsed = with_cut_line(archive).select(
        "source_file",
        "batch_hour",
        *FIELD_NAMES,
        *[c.alias(f"_p_{n}") for c, n in zip(field_columns(), FIELD_NAMES)],
    )
    differs = F.lit(False)
    has_null = F.lit(False)
    for n in FIELD_NAMES:
        differs = differs | ~F.col(n).eqNullSafe(F.col(f"_p_{n}"))
        has_null = has_null | F.col(n).isNull()
    return reparsed.groupBy("source_file", "batch_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(differs.cast("long")).alias("mismatched_rows"),
        F.sum(has_null.cast("long")).alias("null_field_rows"),
    )


def batch_completeness(latest_manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest files in the delivered hours against their delivered line counts.

    ``verdict`` is 'ok' when the counts agree, 'missing' when no line
    arrived, else 'mismatch'.
    """
    bounds = lines.agg(F.min("batch_hour").alias("lo"), F.max("batch_hour").alias("hi")).first()
    actual = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("actual_lines"))
    inside = latest_manifest.where(F.col("batch_hour").between(bounds["lo"], bounds["hi"]))
    joined = inside.join(actual, "source_file", "left").withColumn(
        "actual_lines", F.coalesce("actual_lines", F.lit(0)).cast("long")
    )
    return completeness_verdicts(joined)


def completeness_verdicts(files: DataFrame) -> DataFrame:
    """The manifest rows of files with their ``actual_lines``, judged as ``batch_completeness`` says."""
    verdict = (
        F.when(F.col("actual_lines") == F.col("declared_lines"), "ok")
        .when(F.col("actual_lines") == 0, "missing")
        .otherwise("mismatch")
    )
    return files.select(
        "batch_id",
        "source_file",
        F.lower(F.trim("status")).alias("status"),
        "declared_lines",
        "actual_lines",
        verdict.alias("verdict"),
    )


def redelivery_diff(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing file that is both archived and delivered again: lines kept, lost and added by a replay.

    Lines compare by value and number of copies. Only files in both tables are
    shuffled, and lines travel as their SHA-256 digests.
    """
    spark = lines.sparkSession
    again = lines.select("source_file").distinct().join(archive.select("source_file").distinct(), "source_file")
    again = materialize(again, spark, "redelivered-files")

    def copies(rows: DataFrame, archived: int) -> DataFrame:
        return rows.join(again, "source_file", "left_semi").select(
            "source_file", F.unhex(F.sha2("value", 256)).alias("line"), F.lit(archived).alias("a"), F.lit(1 - archived).alias("d")
        )

    per_line = (
        copies(archive, 1).union(copies(lines, 0)).groupBy("source_file", "line").agg(F.sum("a").alias("a"), F.sum("d").alias("d"))
    )
    per_file = per_line.groupBy("source_file").agg(
        F.sum(F.least("a", "d")).alias("kept_lines"),
        F.sum(F.greatest(F.col("a") - F.col("d"), F.lit(0))).alias("lost_lines"),
        F.sum(F.greatest(F.col("d") - F.col("a"), F.lit(0))).alias("added_lines"),
    )
    return per_file.withColumn("same", (F.col("lost_lines") == 0) & (F.col("added_lines") == 0))
