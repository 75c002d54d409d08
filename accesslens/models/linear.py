"""Per-request linear regressions of a client label on eleven request features.

The fit is Spark ML's ``LinearRegression`` with the normal-equation solver:
executors sum the 12x12 Gram matrix in one pass and the driver solves it;
a singular system falls back to Spark's quasi-Newton solver, which still
minimises the squared error. Scoring and every metric are DataFrame
expressions over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.literals import literal_rows
from accesslens.operators.features import FEATURE_NAMES


@dataclass(frozen=True)
class LinearFit:
    """Intercept and coefficients of a fitted regression, in ``FEATURE_NAMES`` order."""

    intercept: float
    coefficients: tuple[float, ...]
    iterations: int
    model: LinearRegressionModel | None = None

    def predict(self, features: Column | str = "features") -> Column:
        f = F.col(features) if isinstance(features, str) else features
        total = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            total = total + F.lit(w) * f.getItem(i)
        return total


def fit(rows: DataFrame, label: str, features: str = "features") -> LinearFit:
    """Unregularized least squares with intercept of ``label`` on the feature array."""
    data = rows.select(array_to_vector(features).alias("_fv"), F.col(label).cast("double").alias("_label"))
    lr = LinearRegression(
        featuresCol="_fv", labelCol="_label", regParam=0.0, elasticNetParam=0.0, solver="normal"
    )
    model = lr.fit(data)
    try:
        iterations = int(model.summary.totalIterations)
    except Exception:
        iterations = 0
    return LinearFit(float(model.intercept), tuple(float(c) for c in model.coefficients), iterations, model)


def coefficient_rows(spark: SparkSession, result: LinearFit) -> DataFrame:
    """The fit as rows (term, value): 'intercept', then one per feature."""
    rows = [("intercept", result.intercept)] + list(zip(FEATURE_NAMES, result.coefficients))
    return literal_rows(spark, rows, [("term", "string"), ("value", "double")])


def scored(rows: DataFrame, result: LinearFit, label: str) -> DataFrame:
    """Adds ``label`` (as a double), ``prediction`` and ``residual`` = label - prediction."""
    return rows.withColumn("prediction", result.predict("features")).withColumn(
        "_y", F.col(label).cast("double")
    ).withColumn("residual", F.col("_y") - F.col("prediction"))


def residual_rows(rows: DataFrame, result: LinearFit, label: str) -> DataFrame:
    """client_ip, label, prediction and residual for each row."""
    s = scored(rows, result, label)
    return s.select("client_ip", F.col("_y").alias("label"), "prediction", "residual")


def error_metrics(rows: DataFrame, result: LinearFit, label: str) -> DataFrame:
    """One row: n, rmse, mae and r2 (about the mean label of these rows); NULL metrics for no rows."""
    s = scored(rows, result, label)
    agg = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sum(F.col("residual") * F.col("residual")).alias("_sse"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return agg.select("n", "rmse", "mae", r2.cast("double").alias("r2"))


def training_summary(rows: DataFrame, result: LinearFit, label: str) -> DataFrame:
    """train_rows, rmse, r2, mae and the solver's iteration count."""
    m = error_metrics(rows, result, label)
    return m.select(
        F.col("n").alias("train_rows"), "rmse", "r2", "mae", F.lit(result.iterations).cast("int").alias("total_iterations")
    )


def holdout_metrics(rows: DataFrame, result: LinearFit, label: str) -> DataFrame:
    """test_rows, rmse, mae and r2 on held-out rows."""
    m = error_metrics(rows, result, label)
    return m.select(F.col("n").alias("test_rows"), "rmse", "mae", "r2")


def per_client_predictions(rows: DataFrame, result: LinearFit, label: str, with_split: bool = True) -> DataFrame:
    """One row per client: model rows, mean prediction and the (per-client constant) label."""
    s = scored(rows, result, label)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg("prediction").alias("prediction"),
        F.max("_y").alias("actual"),
    ]
    if with_split:
        out = s.groupBy("client_ip", "split").agg(*aggs)
        return out.select("client_ip", "split", "rows", "prediction", "actual")
    return s.groupBy("client_ip").agg(*aggs).select("client_ip", "rows", "prediction", "actual")


def objective_history(rows: DataFrame, label: str, features: str = "features") -> list[float]:
    """Half the mean squared error after each step of an iterative fit, the first for the mean label alone.

    Spark's quasi-Newton solver walks towards the same solution as ``fit``. It works
    on a label divided by its standard deviation, which is undone here.
    """
    data = rows.select(array_to_vector(features).alias("_fv"), F.col(label).cast("double").alias("_label"))
    spread = data.agg(F.var_samp("_label")).first()[0]
    if not spread:
        return [0.0]
    solver = LinearRegression(featuresCol="_fv", labelCol="_label", regParam=0.0, solver="l-bfgs", maxIter=500, tol=1e-9)
    return [float(step) * spread for step in solver.fit(data).summary.objectiveHistory]
