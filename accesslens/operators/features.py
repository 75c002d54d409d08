"""Model inputs: request features, the client split and category indexes.

The categorical index is a frequency ranking computed as a distributed
aggregate and sort, and applied by joins, so the vocabulary (URLs keep their
query strings) never has to fit on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS, split_bucket, to_double
from accesslens.operators.ranking import ordered_position
from accesslens.session import materialize

LABELS = ["num_unique_url_access", "total_time_session"]
MODEL_INPUT_COLUMNS = ["client_ip", *NUMERIC_FIELDS, *CATEGORICAL_FIELDS, *LABELS]
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORICAL_FIELDS]
# Feature order of the per-request regressions.
FEATURE_NAMES = [*NUMERIC_FIELDS, *INDEX_COLUMNS]


def with_numbers(rows: DataFrame, *others: str) -> DataFrame:
    """The seven numeric fields as doubles, NULL if a text isn't a finite decimal number, and the columns ``others``.

    Each text is read once: the numbers come out of a one-row generator, so that
    a filter on them doesn't read the texts again.
    """
    read = F.inline(F.array(F.struct(*[to_double(name).alias(name) for name in NUMERIC_FIELDS])))
    finite = [F.when(F.abs(name) < float("inf"), F.col(name)).alias(name) for name in NUMERIC_FIELDS]
    return rows.select(read, *others).select(*finite, *others)


def model_input_rows(features: DataFrame) -> DataFrame:
    """Seven numeric fields as doubles, four categorical strings and both labels; complete rows only.

    Text that is not a finite decimal number ('' or '-') becomes NULL; the
    rows are filtered after the cast, so such rows drop out.
    """
    return complete_rows(with_numbers(features, "client_ip", *CATEGORICAL_FIELDS, *LABELS))


def complete_rows(rows: DataFrame, *others: str) -> DataFrame:
    """The model's columns, and ``others``, of those rows that have them all; the numeric fields are numbers already."""
    return rows.select(*MODEL_INPUT_COLUMNS, *others).dropna(subset=MODEL_INPUT_COLUMNS)


def clients_with_input(events: DataFrame) -> DataFrame:
    """Clients with at least one complete row in ``model_input_rows``, found without joining the labels.

    A client's labels are known once any of its requests has a valid time.
    """
    usable = F.lit(True)
    for name in NUMERIC_FIELDS:
        usable = usable & F.coalesce(F.abs(to_double(name)) < float("inf"), F.lit(False))
    for name in CATEGORICAL_FIELDS:
        usable = usable & F.col(name).isNotNull()
    found = events.groupBy("client_ip").agg(F.bool_or(usable).alias("usable"), F.max("create_date").alias("seen"))
    return found.where("client_ip IS NOT NULL AND usable AND seen IS NOT NULL").select("client_ip")


def client_split(rows: DataFrame, seed: int = 12345, test_buckets: int = 1, buckets: int = 10) -> DataFrame:
    """One row per client with its hash ``bucket`` and ``split`` ('test' for the first buckets)."""
    clients = rows.select("client_ip").distinct()
    bucket = split_bucket("client_ip", seed, buckets)
    return clients.select(
        "client_ip",
        bucket.alias("bucket"),
        F.when(bucket < test_buckets, "test").otherwise("train").alias("split"),
    )


def with_split(rows: DataFrame, seed: int = 12345, test_buckets: int = 1, buckets: int = 10) -> DataFrame:
    """Adds ``split`` to each row from its client's bucket (a per-row expression, no join)."""
    bucket = split_bucket("client_ip", seed, buckets)
    return rows.withColumn("split", F.when(bucket < test_buckets, "test").otherwise("train"))


def split_rows(
    rows: DataFrame, test: float = 0.1, seed: int = 12345, key: str | None = "client_ip"
) -> tuple[DataFrame, DataFrame]:
    """Train and test rows.

    With a ``key`` (the default, the client) every row of one key falls on
    the same side, decided by the key's hash bucket out of 10, as in
    ``client_split``; ``test`` counts in tenths. The split does not depend on partitioning. With ``key=None`` rows are split one by
    one with ``randomSplit``, which depends on how the input is partitioned.
    """
    if key is None:
        train, held = rows.randomSplit([1.0 - test, test], seed=seed)
        return train, held
    bucket = split_bucket(key, seed)
    cut = int(round(test * 10))
    return rows.where(bucket >= cut), rows.where(bucket < cut)


def category_indexes(train_rows: DataFrame, columns: list[str] = CATEGORICAL_FIELDS) -> DataFrame:
    """For each categorical column, each training value's frequency and 0-based rank.

    Values are ranked by frequency descending, then by value ascending.
    """
    exploded = train_rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    ranked = ordered_position(
        counts, "column_name", [F.desc("frequency"), F.asc("value")], name="category_index"
    )
    return ranked.select("column_name", "value", "frequency", "category_index")


def apply_indexes(
    rows: DataFrame,
    indexes: DataFrame,
    columns: list[str] = CATEGORICAL_FIELDS,
    written: bool = False,
) -> DataFrame:
    """Adds ``<column>_index`` doubles from an index table; unseen values get the column's value count.

    The index table is written first unless ``written`` says it already is.
    """
    spark = rows.sparkSession
    if not written:
        indexes = materialize(indexes, spark, "category-index")
    counts = indexes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["column_name"]: r["n"] for r in counts}
    out = rows
    for c in columns:
        lookup = indexes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("category_index").alias(f"{c}_index")
        )
        out = out.join(lookup, c, "left")
        out = out.withColumn(
            f"{c}_index", F.coalesce(F.col(f"{c}_index"), F.lit(sizes.get(c, 0))).cast("double")
        )
    return out


def with_feature_array(rows: DataFrame) -> DataFrame:
    """Adds ``features``: the seven numeric fields, then the four indexes, as ``array<double>``."""
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]))


def indexed_model_input(
    rows: DataFrame, indexes: DataFrame, split_seed: int = 12345, written: bool = False
) -> DataFrame:
    """Model rows with ``split``, the four indexes and the eleven-feature array."""
    return indexed_columns(apply_indexes(with_split(rows, split_seed), indexes, written=written))


def indexed_columns(rows: DataFrame) -> DataFrame:
    """The columns of ``indexed_model_input`` from rows that have their split, indexes and labels."""
    return with_feature_array(rows).select("client_ip", "split", *INDEX_COLUMNS, "features", *LABELS)
