"""Readers for the log tables.

Each reader takes a path, so the same code reads a local folder in tests and
a shared store on a cluster. Parquet readers are lazy: Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.fields import FIELD_NAMES
from accesslens.sources import hour_tables

ACCESS_LINES = "access_lines"
REQUEST_ARCHIVE = "request_archive"
INGEST_BATCHES = "ingest_batches"

# The delivery hour in the name of a landing file, such as ...2024030413.log.
HOUR_IN_NAME = r"(\d{10})\.log$"

# Schema of the parsed request store: the raw line, its 17 fields and where it came from.
STORE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in FIELD_NAMES]
    + [T.StructField("source_file", T.StringType()), T.StructField("batch_hour", T.TimestampType())]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_hour", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivered lines: ``value``, ``source_file``, ``batch_hour``."""
    return spark.read.parquet(path)


def read_request_archive(spark: SparkSession, path: str) -> DataFrame:
    """The parsed request archive: ``value``, the 17 fields, ``source_file``, ``batch_hour``."""
    return spark.read.parquet(path)


def read_ingest_batches(spark: SparkSession, path: str) -> DataFrame:
    """The landing manifest: one row per landed file and attempt."""
    return spark.read.parquet(path)


def read_log_text(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A plain-text log as one ``value`` row per line (files or folders, any compression).

    A compressed file is read by one task. ``partitions`` deals its lines out to
    more, at the price of a shuffle.
    """
    lines = spark.read.text(path)
    return lines.repartition(partitions) if partitions else lines


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A request store written by ``accesslens.sources.store`` (partitioned by batch hour)."""
    return hour_tables.read(spark, path, STORE_SCHEMA)


def read_log_files(
    spark: SparkSession, folder: str, hour_digits: str = HOUR_IN_NAME, stream: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """The plain-text logs under ``folder`` as delivered lines: ``value``, ``source_file``, ``batch_hour``.

    ``source_file`` is the path below ``folder``. The first group of the pattern
    ``hour_digits`` finds the UTC delivery hour in it, as yyyyMMddHH; a path without
    one gives NULL. Lines end with CR LF, LF or CR. With ``stream`` the rows are an
    unbounded stream, which takes each file whole, ``files_per_batch`` at a time.
    """
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", True)
    if stream and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Paths come percent-encoded, where a plus sign stands for itself. Most need no decoding.
    encoded = F.col("_metadata.file_path")
    decoded = F.when(encoded.contains("%"), F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))).otherwise(encoded)
    root = folder.rstrip("/").partition(":")[2] if "://" in folder or folder.startswith("file:") else folder.rstrip("/")
    start = F.locate(f"{root.lstrip('/')}/", decoded) + len(root.lstrip("/")) + 1
    digits = F.regexp_extract("source_file", hour_digits, 1)
    return (
        reader.text(folder)
        .select("value", F.substring(decoded, start, F.length(decoded)).alias("source_file"))
        .withColumn("batch_hour", F.try_to_timestamp(digits, F.lit("yyyyMMddHH")))
    )


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs under ``folder`` with one JSON object a line: the 17 fields, and all else that the lines hold.

    Fields may come and go over time: those missing in a line are NULL, and further ones are kept in
    ``other_fields``, a JSON object. A line that isn't a JSON object is kept whole in ``bad_line``.
    ``source_file`` is the path below ``folder``. One row per line.
    """
    # Only an object can be read as a structure or a map; anything else gives NULL.
    known = ", ".join(f"{name}: string" for name in FIELD_NAMES)
    parsed = read_log_files(spark, folder).select("value", "source_file", F.try_parse_json("value").alias("parsed"))
    rows = parsed.select(
        "value",
        "source_file",
        F.try_variant_get("parsed", "$", f"struct<{known}>").alias("fields"),
        F.map_filter(
            F.try_variant_get("parsed", "$", "map<string, variant>"), lambda name, _: ~name.isin(FIELD_NAMES)
        ).alias("others"),
    )
    return rows.select(
        "fields.*",
        F.when(F.size("others") > 0, F.to_json("others")).alias("other_fields"),
        F.when(F.col("fields").isNull(), F.col("value")).alias("bad_line"),
        "source_file",
    )


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_access_lines(spark, table_path(tables_dir, ACCESS_LINES))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_request_archive(spark, table_path(tables_dir, REQUEST_ARCHIVE))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ingest_batches(spark, table_path(tables_dir, INGEST_BATCHES))
