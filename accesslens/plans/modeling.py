"""Shared steps of the model programs: from raw lines to fitted models.

The feature table is written once to the shared work folder and read back,
so the several passes of indexing, fitting and scoring read a compact
columnar copy instead of re-parsing the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import CATEGORICAL_FIELDS
from accesslens.models import linear as L
from accesslens.models import trend as TR
from accesslens.operators import features as FT
from accesslens.operators import load as LD
from accesslens.operators import sessions as S
from accesslens.operators.joins import sized_join
from accesslens.session import materialize


@dataclass
class ModelInput:
    rows: DataFrame  # model_input_rows with split
    indexes: DataFrame  # category_indexes over training rows
    indexed: DataFrame  # indexed_model_input


def model_rows(events: DataFrame) -> DataFrame:
    """Complete model rows from request events (timeline, labels, casts, filter)."""
    return FT.model_input_rows(S.client_features(events))


def prepare(events: DataFrame, split_seed: int = 12345, hold_out: bool = True) -> ModelInput:
    """Model rows, the client split, training-set category indexes and the indexed rows.

    Without ``hold_out`` every row is a training row. The log is parsed once, for the labels and
    the rows. Only clients without any valid time lack a label; their requests are left out first,
    so that the labels join rows whose texts are indexes already.
    """
    spark = events.sparkSession
    fields = FT.with_numbers(events, "client_ip", "create_date", *CATEGORICAL_FIELDS)
    fields = FT.with_split(fields, split_seed) if hold_out else fields.withColumn("split", F.lit("train"))
    fields = materialize(fields, spark, "model-fields")
    labels = S.client_summary(fields, unique_urls=True).select("client_ip", *FT.LABELS)
    labels = materialize(labels, spark, "client-labels")
    rows = FT.complete_rows(S.join_client_summary(fields, labels, written=True), "split")

    unlabelled = labels.where("total_time_session IS NULL").select("client_ip")
    requests = fields.drop("create_date").dropna()
    requests = sized_join(requests, unlabelled, "client_ip", "left_anti", name="unlabelled-clients")
    indexes = materialize(FT.category_indexes(requests.where("split = 'train'")), spark, "category-index")
    indexed = FT.apply_indexes(requests, indexes, written=True).drop(*CATEGORICAL_FIELDS)
    indexed = materialize(S.join_client_summary(indexed, labels, written=True), spark, "indexed-input")
    return ModelInput(rows, indexes, FT.indexed_columns(indexed))


def train_rows(mi: ModelInput) -> DataFrame:
    return mi.indexed.where(F.col("split") == "train")


def test_rows(mi: ModelInput) -> DataFrame:
    return mi.indexed.where(F.col("split") == "test")


def fit_client_model(mi: ModelInput, label: str) -> L.LinearFit:
    return L.fit(train_rows(mi), label)


def load_series(events: DataFrame, origin: str = LD.DEFAULT_ORIGIN) -> DataFrame:
    """The dated load series, written once for the several passes of the trend fits."""
    series = LD.dated_cells(LD.minute_url_load(events, origin))
    return materialize(series, events.sparkSession, "load-series")


def trend(series: DataFrame) -> TR.Line:
    return TR.fit_line(series, "minutes", "label")
