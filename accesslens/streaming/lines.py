"""Structured Streaming over landing folders of log lines.

A stream reads new files of a folder (Parquet lines with ``value``,
``source_file`` and ``batch_hour``). Its progress and any aggregation state
live in a checkpoint folder, so a restarted query resumes at the first
unfinished micro-batch. Outputs are written per micro-batch into
``epoch=<id>`` folders, overwritten on replay, which makes each write
idempotent: a micro-batch run twice after a failure leaves one copy.
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import LINES_SCHEMA

EPOCH = "epoch"


def line_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded DataFrame of the Parquet line files in ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def epoch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output to ``<path>/epoch=<id>``.

    ``outputs`` maps an output folder to a function of the micro-batch.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Several outputs read the same micro-batch: keep it for the duration
        # of this epoch instead of parsing it once per output. A lost block is
        # recomputed from the batch's own input.
        shared = len(outputs) > 1
        if shared:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for path, build in outputs.items():
                build(batch).write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")
        finally:
            if shared:
                batch.unpersist()

    return write


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    output_mode: str = "append",
    name: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Processes everything available now, in as many micro-batches as needed, then stops.

    Run it again with the same ``checkpoint`` to pick up files that arrived
    since; a query stopped part-way resumes where it left off.
    ``state_partitions`` sets how many partitions an aggregating stream
    keeps its state in. Spark fixes that number at the first start of a
    checkpoint, so size it for the key count the stream will reach; later
    runs keep the number they started with.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(outputs))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()


def read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``epoch`` number."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key across micro-batch updates (an update-mode table's current state)."""
    values = [c for c in updates.columns if c not in keys and c != EPOCH]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, "_v.*")
