"""Writers for the parsed request store and the job outputs.

The store holds ``value``, the 17 fields, ``source_file`` and ``batch_hour``,
partitioned by ``batch_hour``. An upsert rewrites the hours that the incoming
files had or get, and they change over to the new rows in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize
from accesslens.sources import hour_tables
from accesslens.sources.tables import STORE_SCHEMA, read_store

STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def append_requests(requests: DataFrame, path: str, compression: str = "gzip") -> None:
    """Appends parsed rows as compressed Parquet; a rerun appends them again."""
    requests.write.mode("append").option("compression", compression).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrites a Parquet output."""
    df.write.mode("overwrite").parquet(path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Names each table as a temporary view so that SQL can query it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_store(rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Makes ``rows`` the whole content of the store at ``path``."""
    hour_tables.replace_hours(rows.sparkSession, path, rows.select(*STORE_COLUMNS), compression=compression)


def file_counts(rows: DataFrame) -> DataFrame:
    """Per landing file and hour of store rows: the lines, and those that matched the layout and so have a time field."""
    parsed = F.sum((F.col("time_created") != "").cast("long"))
    return rows.groupBy("source_file", "batch_hour").agg(F.count("*").alias("lines"), parsed.alias("parsed_lines"))


def upsert_files(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    compression: str = "gzip",
    load: str | None = None,
    dealt: bool = False,
    counts_path: str | None = None,
) -> list:
    """Replaces, in the store at ``path``, every landing file present in ``incoming``.

    All stored rows of these files go, whatever hour they were stored under, and
    all incoming rows take their place, repeated deliveries included. The incoming
    rows are written once, to where the store keeps them, and their files and hours are
    read from there, so the batch is parsed once. Applying the same batch twice
    leaves the store as it was. Returns the hours rewritten;
    ``load`` names the load in ``hour_tables.completed_loads``; ``dealt`` is as in ``hour_tables.write_rows``.
    The ``file_counts`` of the incoming rows are written to ``counts_path``, if it is given.
    """
    load = load or hour_tables.new_load()
    incoming = hour_tables.write_rows(spark, path, incoming.select(*STORE_COLUMNS), load, compression, dealt)
    named = incoming
    if counts_path:
        write_table(file_counts(incoming), counts_path)
        named = spark.read.parquet(counts_path)
    files = materialize(named.select("source_file").distinct(), spark, "incoming-files")
    store = read_store(spark, path)
    # Only the file column of the store is read to find the hours to rewrite, and those of them with rows to keep.
    stored = store.select("source_file", "batch_hour").distinct().join(files.withColumn("new", F.lit(True)), "source_file", "left")
    stored = stored.select("batch_hour", F.col("new").isNotNull().alias("rewrite"), F.col("new").isNull().alias("keep"))
    loaded = hour_tables.written_hours(spark, path, load).select("batch_hour", F.lit(True).alias("rewrite"), F.lit(False).alias("keep"))
    found = loaded.union(stored).groupBy("batch_hour").agg(F.bool_or("rewrite").alias("rewrite"), F.bool_or("keep").alias("keep"))
    found = found.where("rewrite").collect()
    hours = [row["batch_hour"] for row in found]
    mixed = [row["batch_hour"] for row in found if row["keep"]]
    in_mixed = F.col("batch_hour").isin([hour for hour in mixed if hour is not None])
    if None in mixed:
        in_mixed = in_mixed | F.col("batch_hour").isNull()
    kept = store.where(in_mixed).join(files, "source_file", "left_anti").select(*STORE_COLUMNS)
    hour_tables.replace_hours(spark, path, kept, hours, compression, load)
    return hours
