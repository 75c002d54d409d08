"""The model programs: the load trend and the two per-request client regressions.

Each job writes its fitted model and its reports under an output root and
returns its main table. Fitted figures go to small report tables instead of
the console.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.fields import NUMERIC_FIELDS
from accesslens.functions.literals import literal_rows
from accesslens.models import linear as L
from accesslens.models import trend as TR
from accesslens.operators import behaviour as B
from accesslens.operators import features as FT
from accesslens.operators import load as LD
from accesslens.operators import sessions as S
from accesslens.plans import modeling as M
from accesslens.session import ensure_utc, materialize, work_dir
from accesslens.sources import store as ST


# Columns of the cross-validation table of the default grid (maxIter x elasticNetParam).
CV_COLUMNS = [("max_iter", "int"), ("elastic_net_param", "double"), ("avg_mae", "double"), ("is_best", "boolean")]


@dataclass
class TrendJobResult:
    standardized: DataFrame
    line: TR.Line
    cv_rows: list
    mean: float
    std: float


def load_trend_job(
    spark: SparkSession, events: DataFrame, out_root: str, origin: str = LD.DEFAULT_ORIGIN
) -> TrendJobResult:
    """Cross-validates the trend (six candidates, three folds, MAE), detrends and standardizes.

    Writes the cross-validation table, the best line, its training MAE, RMSE
    and R squared, the scaler's mean and deviation, and the standardized series.
    """
    ensure_utc(spark)
    root = out_root.rstrip("/")
    series = M.load_series(events, origin)
    cv_model, cv_rows = TR.cross_validate(series)
    line = TR.best_line(cv_model)
    cv_model.bestModel.write().overwrite().save(f"{root}/trend_model")
    ST.write_table(literal_rows(spark, cv_rows, CV_COLUMNS), f"{root}/trend_cross_validation")
    ST.write_table(TR.line_terms(spark, line), f"{root}/trend_fit")
    ST.write_table(TR.fit_metrics(series, line), f"{root}/trend_metrics")

    detrended = materialize(TR.detrend(series, line, of="minutes"), spark, "detrended")
    mean, std = TR.scale_stats(detrended, "close_detrend")
    ST.write_table(literal_rows(spark, [(mean, std)], [("mean", "double"), ("std", "double")]), f"{root}/scale_stats")
    scaled = TR.standardize(detrended, "close_detrend", mean, std, "close_detrend_scale").select(
        "create_ts", "minutes", "number_req", "req_url", "close_detrend_scale"
    )
    ST.write_table(scaled, f"{root}/load_standardized")
    return TrendJobResult(spark.read.parquet(f"{root}/load_standardized"), line, cv_rows, mean, std)


@dataclass
class ClientModelResult:
    coefficients: DataFrame
    fit: L.LinearFit
    inputs: M.ModelInput


def client_model_job(spark: SparkSession, events: DataFrame, label: str, out_root: str) -> ClientModelResult:
    """Builds features, splits by client, indexes on training rows, fits ``label`` and reports.

    Saves the fitted model and the category index (needed to score new
    rows), the coefficients, the training summary, the training residuals,
    the held-out rows' predictions and the held-out metrics.
    """
    ensure_utc(spark)
    root = out_root.rstrip("/")
    mi = M.prepare(events)
    fit = M.fit_client_model(mi, label)
    fit.model.write().overwrite().save(f"{root}/model")
    ST.write_table(mi.indexes, f"{root}/category_index")
    coefficients = L.coefficient_rows(spark, fit)
    ST.write_table(coefficients, f"{root}/coefficients")
    ST.write_table(L.training_summary(M.train_rows(mi), fit, label), f"{root}/training_summary")
    ST.write_table(L.residual_rows(M.train_rows(mi), fit, label), f"{root}/residuals")
    ST.write_table(L.residual_rows(M.test_rows(mi), fit, label), f"{root}/holdout_predictions")
    ST.write_table(L.holdout_metrics(M.test_rows(mi), fit, label), f"{root}/holdout_metrics")
    return ClientModelResult(spark.read.parquet(f"{root}/coefficients"), fit, mi)


@dataclass
class SavedModel:
    """A fitted client regression and the category index it was trained with."""

    fit: L.LinearFit
    indexes: DataFrame


def save_history_models(spark: SparkSession, history_events: DataFrame, labels: list[str], out_root: str) -> None:
    """Fits each of ``labels`` on all history rows and saves it with its category index under ``<out_root>/<label>``.

    Category indexes come from all history rows too.
    """
    ensure_utc(spark)
    mi = M.prepare(history_events, hold_out=False)
    for label in labels:
        M.fit_client_model(mi, label).model.write().overwrite().save(f"{out_root}/{label}/model")
        ST.write_table(mi.indexes, f"{out_root}/{label}/category_index")


def load_client_model(spark: SparkSession, root: str) -> SavedModel:
    """Loads what ``client_model_job`` or ``save_history_models`` saved under ``root``."""
    model = LinearRegressionModel.load(f"{root}/model")
    fit = L.LinearFit(float(model.intercept), tuple(float(c) for c in model.coefficients), 0, model)
    return SavedModel(fit, spark.read.parquet(f"{root}/category_index"))


def with_predictions(events: DataFrame, saved: dict[str, SavedModel]) -> DataFrame:
    """Adds one prediction column per saved model to each request, which may come as a stream.

    A prediction needs nothing but the request itself. It is NULL if one of the
    seven numeric fields isn't a finite number. Models that were saved together
    share their category index, which is then joined once; values that it doesn't
    hold get the unseen index.
    """
    indexes = next(iter(saved.values())).indexes
    keep = [c for c in events.columns if c not in NUMERIC_FIELDS]
    rows = FT.with_feature_array(FT.apply_indexes(FT.with_numbers(events, *keep), indexes, written=True))
    return rows.withColumns({name: model.fit.predict() for name, model in saved.items()})


def score_with_history(
    spark: SparkSession, history_events: DataFrame, current_events: DataFrame, label: str = "total_time_session"
) -> DataFrame:
    """Fits ``label`` on all history rows and scores each current client.

    One row per current client: its complete model rows, mean prediction and
    actual label within the current data. Predictions need only the request, and
    the actual label comes out of the same grouping, so requests aren't joined to
    their client's summary.
    """
    root = work_dir(spark, "history-models")
    save_history_models(spark, history_events, [label], root)
    scored = with_predictions(current_events, {"prediction": load_client_model(spark, f"{root}/{label}")})
    actual = {
        "total_time_session": S.span_seconds(F.min("create_date"), F.max("create_date")),
        "num_unique_url_access": F.count_distinct("req_url"),
    }[label]
    clients = scored.groupBy("client_ip").agg(
        F.count("prediction").alias("rows"),
        F.avg("prediction").alias("prediction"),
        actual.cast("double").alias("actual"),
        F.max("create_date").alias("seen"),
    )
    return clients.where("client_ip IS NOT NULL AND rows > 0 AND seen IS NOT NULL").drop("seen")


def objective_histories(spark: SparkSession, events: DataFrame, labels: dict[str, str]) -> DataFrame:
    """The training error after each solver step, for every label column; ``labels`` gives their names in the result."""
    ensure_utc(spark)
    rows = M.train_rows(M.prepare(events))
    steps = [
        (name, n, value) for label, name in labels.items() for n, value in enumerate(L.objective_history(rows, label))
    ]
    return literal_rows(spark, steps, [("model", "string"), ("iteration", "int"), ("objective", "double")])


def early_forecast_job(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Predicts each client's session length and distinct URLs from its first ten minutes.

    Saves both models and their errors on the held-out clients under ``out_root``
    and returns one row per client with both predictions.
    """
    ensure_utc(spark)
    clients = FT.with_split(B.early_activity(events)).withColumn("features", F.array(*B.EARLY_FEATURES))
    clients = materialize(clients, spark, "early-activity")
    out = clients
    for label, name in {"total_time_session": "session_sec", "num_unique_url_access": "unique_urls"}.items():
        fit = L.fit(clients.where("split = 'train'"), label)
        fit.model.write().overwrite().save(f"{out_root}/{name}/model")
        ST.write_table(L.holdout_metrics(clients.where("split = 'test'"), fit, label), f"{out_root}/{name}/holdout_metrics")
        out = out.withColumn(f"actual_{name}", F.col(label)).withColumn(f"predicted_{name}", fit.predict())
    return out.select(
        "client_ip", "split", "actual_session_sec", "predicted_session_sec", "actual_unique_urls", "predicted_unique_urls"
    )


def behaviour_groups_job(spark: SparkSession, profiles: DataFrame, out_root: str, groups: int = 5) -> DataFrame:
    """Groups clients by requests, distinct URLs and session length, to tell crawlers and proxies from visitors.

    k-means runs on the logarithms of the three figures, each scaled to mean 0 and
    deviation 1. Groups are numbered by size, largest first. A report of their sizes
    and mean figures is written under ``out_root``.
    """
    figures = ["requests", "num_unique_url_access", "total_time_session"]
    logs = profiles.where("total_time_session IS NOT NULL").select(
        "client_ip", *figures, *[F.log1p(name).alias(f"log_{name}") for name in figures]
    )
    logs = materialize(logs, spark, "client-figures")
    scale = logs.agg(*[f(f"log_{n}").alias(f"{k}_{n}") for n in figures for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    scaled = [
        ((F.col(f"log_{n}") - scale[f"m_{n}"]) / scale[f"s_{n}"]) if scale[f"s_{n}"] else F.lit(0.0) for n in figures
    ]
    points = logs.select("client_ip", *figures, array_to_vector(F.array(*scaled)).alias("features"))
    distinct = logs.select(*figures).distinct().limit(groups).count()
    if distinct < 2:
        placed = points.withColumn("group", F.lit(0))
    else:
        for seed in range(10):
            model = KMeans(k=min(groups, distinct), seed=seed, maxIter=200, tol=1e-6).fit(points)
            if sum(size > 0 for size in model.summary.clusterSizes) == min(groups, distinct):
                break
        placed = model.transform(points).withColumnRenamed("prediction", "group")
    placed = materialize(placed.drop("features"), spark, "client-groups")
    sizes = placed.groupBy("group").agg(F.count("*").alias("group_size"), *[F.avg(n).alias(f"mean_{n}") for n in figures])
    # One row per group.
    number = F.row_number().over(Window.orderBy(F.desc("group_size"), "group"))
    sizes = materialize(sizes.withColumn("group_id", number), spark, "group-sizes")
    ST.write_table(sizes.drop("group"), f"{out_root}/groups")
    return placed.join(F.broadcast(sizes), "group").select("client_ip", "group_id", "group_size")
