"""The load trend: one least-squares line of request counts against time.

A single-feature least-squares line is exactly the ``regr_slope`` and
``regr_intercept`` SQL aggregates, one partial-aggregated pass over the
series. Cross-validation goes through Spark ML, as the load program
does, on a written copy of the series so its passes do not recompute it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.literals import literal_rows
from accesslens.session import materialize


@dataclass(frozen=True)
class Line:
    """An intercept and slope with the number of rows they were fitted on."""

    intercept: float
    slope: float
    rows: int

    def predict(self, x: Column | str) -> Column:
        c = F.col(x) if isinstance(x, str) else x
        return F.lit(self.intercept) + F.lit(self.slope) * c


def line_aggregates(x: str, y: str) -> list[Column]:
    """Aggregates of an ordinary least-squares line of ``y`` on ``x`` (slope 0 when ``x`` is constant)."""
    slope = F.coalesce(F.regr_slope(F.col(y).cast("double"), F.col(x)), F.lit(0.0))
    return [
        F.avg(F.col(y).cast("double")).alias("_ybar"),
        F.avg(F.col(x)).alias("_xbar"),
        slope.alias("slope"),
        F.count(F.col(y)).alias("rows"),
    ]


def fit_line(df: DataFrame, x: str = "minutes", y: str = "label") -> Line:
    """Fits the line over rows where both are present; one pass, a few numbers to the driver."""
    r = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(*line_aggregates(x, y)).first()
    if not r["rows"]:
        return Line(float("nan"), float("nan"), 0)
    intercept = r["_ybar"] - r["slope"] * r["_xbar"]
    return Line(float(intercept), float(r["slope"]), int(r["rows"]))


def line_terms(spark: SparkSession, line: Line, x: str = "minutes") -> DataFrame:
    """The fitted line as rows (term, value)."""
    return literal_rows(
        spark, [("intercept", line.intercept), (x, line.slope)], [("term", "string"), ("value", "double")]
    )


def fit_metrics(df: DataFrame, line: Line, x: str = "minutes", y: str = "label") -> DataFrame:
    """MAE, RMSE and R squared of ``line`` on ``df``, with the row count; one aggregate pass."""
    err = F.col(y).cast("double") - line.predict(x)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))).alias("_sst"),
        F.count(F.lit(1)).alias("rows"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return agg.select("mae", "rmse", r2.cast("double").alias("r2"), "rows")


def detrend(df: DataFrame, line: Line, of: str = "minutes", x: str = "minutes") -> DataFrame:
    """Adds ``prediction`` and ``close_detrend`` = ``of`` - prediction.

    The load program subtracts the predicted count from the time index
    (``of="minutes"``); ``of="label"`` gives the detrended count instead.
    """
    return df.withColumn("prediction", line.predict(x)).withColumn(
        "close_detrend", F.col(of).cast("double") - F.col("prediction")
    )


def scale_stats(df: DataFrame, column: str = "close_detrend") -> tuple[float, float]:
    """Mean and sample standard deviation (0.0 for a single row) of a column."""
    r = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s"), F.count(column).alias("n")).first()
    mean = float(r["m"]) if r["m"] is not None else float("nan")
    std = float(r["s"]) if r["n"] and r["n"] > 1 and r["s"] is not None else 0.0
    return mean, std


def standardize(df: DataFrame, column: str, mean: float, std: float, out: str) -> DataFrame:
    """Adds ``out`` = (column - mean) / std, or 0.0 when std is 0."""
    if std == 0.0 or std != std:
        return df.withColumn(out, F.lit(0.0))
    return df.withColumn(out, (F.col(column) - F.lit(mean)) / F.lit(std))


def fold_column(df: DataFrame, keys: list[str], folds: int = 3, name: str = "fold") -> DataFrame:
    """Adds a deterministic fold number in [0, folds) from a hash of ``keys``."""
    return df.withColumn(name, F.pmod(F.xxhash64(*keys), F.lit(folds)).cast("int"))


def cross_validate(
    series: DataFrame,
    grid: dict[str, list] | None = None,
    folds: int = 3,
    fold_keys: list[str] | None = None,
    x: str = "minutes",
    y: str = "label",
):
    """Cross-validates a linear trend over a parameter grid by mean absolute error.

    ``grid`` maps ``LinearRegression`` parameter names to candidate values
    (default: ``maxIter`` 2, 3, 4 times ``elasticNetParam`` 0, 1). Returns
    the fitted ``CrossValidatorModel`` and one row per candidate with its
    average held-out MAE; the best model is refitted on all rows.
    """
    grid = grid or {"maxIter": [2, 3, 4], "elasticNetParam": [0.0, 1.0]}
    keys = fold_keys or ["create_ts", "req_url"]
    data = fold_column(series.select(*keys, x, F.col(y).cast("double").alias("label")), keys, folds)
    data = materialize(data, series.sparkSession, "trend-cv-input")
    assembler = VectorAssembler(inputCols=[x], outputCol="trend_features")
    lr = LinearRegression(featuresCol="trend_features", labelCol="label", regParam=0.0)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(lr.getParam(name), values)
    maps = builder.build()
    cv = CrossValidator(
        estimator=Pipeline(stages=[assembler, lr]),
        estimatorParamMaps=maps,
        evaluator=RegressionEvaluator(metricName="mae", labelCol="label"),
        foldCol="fold",
        # Candidates are small fits over a written series: run them side by side.
        parallelism=max(1, len(maps)),
    )
    model = cv.fit(data)
    names = list(grid)
    best = min(range(len(maps)), key=lambda i: model.avgMetrics[i])
    rows = []
    for i, pm in enumerate(maps):
        values = {p.name: v for p, v in pm.items()}
        rows.append((*[values[n] for n in names], float(model.avgMetrics[i]), i == best))
    return model, rows


def best_line(cv_model) -> Line:
    lr_model = cv_model.bestModel.stages[-1]
    return Line(float(lr_model.intercept), float(lr_model.coefficients[0]), -1)


def per_group_lines(series: DataFrame, group: str = "req_url", x: str = "minutes", y: str = "label") -> DataFrame:
    """A separate least-squares line per group, for groups with at least two distinct ``x``.

    Each line is built from mergeable aggregates, so a very busy group is
    combined from partial results rather than handled by one task.
    """
    fits = series.groupBy(group).agg(
        F.count(F.lit(1)).alias("cells"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y).cast("double"), F.col(x)).alias("_slope"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
    )
    return fits.where(F.col("_lo") < F.col("_hi")).select(
        group, "cells", "intercept", (F.col("_slope") * 1440).alias("slope_per_day")
    )
