"""The per-request regressions against NumPy least squares on the same rows."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from accesslens.functions.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from accesslens.models import linear as L
from accesslens.operators import features as FT
from accesslens.operators import parse as P
from accesslens.plans import modeling as M
from accesslens.plans import queries as Q
from compare import data_dir

LABELS = ["num_unique_url_access", "total_time_session"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def prepared(request, spark):
    tables = data_dir(request.param)
    return tables, M.prepare(Q._events(spark, tables))


def _design(rows):
    x = np.array([r.features for r in rows], dtype=float)
    return np.hstack([np.ones((len(x), 1)), x])


@pytest.mark.parametrize("label", LABELS)
def test_fit_minimises_squared_error(prepared, label):
    _, mi = prepared
    train = M.train_rows(mi).collect()
    fit = M.fit_client_model(mi, label)
    a = _design(train)
    y = np.array([r[label] for r in train], dtype=float)
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    best = a @ beta
    ours = a @ np.array([fit.intercept, *fit.coefficients])
    sse_best = float(((y - best) ** 2).sum())
    sse_ours = float(((y - ours) ** 2).sum())
    assert sse_ours <= sse_best * (1 + 1e-6) + 1e-9
    scale = max(1.0, float(np.abs(y).max()))
    assert np.allclose(ours, best, atol=1e-4 * scale)


@pytest.mark.parametrize("label", LABELS)
def test_summary_residuals_and_holdout(prepared, spark, label):
    _, mi = prepared
    fit = M.fit_client_model(mi, label)
    train = M.train_rows(mi)
    res = L.residual_rows(train, fit, label).collect()
    summary = L.training_summary(train, fit, label).first()
    r = np.array([x.residual for x in res])
    y = np.array([x.label for x in res])
    assert summary.train_rows == len(res)
    assert summary.rmse == pytest.approx(float(np.sqrt((r**2).mean())), rel=1e-9)
    assert summary.mae == pytest.approx(float(np.abs(r).mean()), rel=1e-9)
    assert summary.r2 == pytest.approx(1 - (r**2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6, abs=1e-9)
    assert abs(r.sum()) <= 1e-6 * max(1.0, np.abs(y).sum())
    test = M.test_rows(mi)
    hold = L.holdout_metrics(test, fit, label).first()
    assert hold.test_rows == test.count()


@pytest.mark.parametrize("label", LABELS)
def test_per_client_prediction_is_mean_of_rows(prepared, label):
    _, mi = prepared
    fit = M.fit_client_model(mi, label)
    per_client = L.per_client_predictions(mi.indexed, fit, label)
    rows = L.scored(mi.indexed, fit, label).groupBy("client_ip").agg(F.avg("prediction").alias("p")).collect()
    want = {r.client_ip: r.p for r in rows}
    got = per_client.collect()
    assert len(got) == len(want)
    for r in got:
        assert r.prediction == pytest.approx(want[r.client_ip], rel=1e-9, abs=1e-9)


def test_split_is_by_client(prepared):
    _, mi = prepared
    sides = mi.indexed.groupBy("client_ip").agg(F.count_distinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0


def test_recovers_known_linear_label(prepared, spark):
    _, mi = prepared
    weights = [0.0, 0.0, 0.0, 0.01, 0.0, 0.0, 0.002, 0.5, 0.25, 1.0, 2.0]
    expr = F.lit(3.0)
    for i, w in enumerate(weights):
        expr = expr + F.lit(w) * F.col("features").getItem(i)
    rows = mi.indexed.withColumn("synthetic", expr)
    fit = L.fit(rows, "synthetic")
    pred = L.scored(rows, fit, "synthetic").agg(F.max(F.abs("residual"))).first()[0]
    assert pred < 1e-6


def test_model_job_outputs(spark, small_dir):
    import tempfile

    from accesslens.plans import model_jobs as MJ

    out = tempfile.mkdtemp(prefix="model-job-")
    result = MJ.client_model_job(spark, Q._events(spark, small_dir), "total_time_session", out)
    assert result.coefficients.count() == 12
    for name in ["coefficients", "training_summary", "residuals", "holdout_predictions", "holdout_metrics", "category_index"]:
        spark.read.parquet(f"{out}/{name}").count()
    from pyspark.ml.regression import LinearRegressionModel

    model = LinearRegressionModel.load(f"{out}/model")
    assert model.intercept == pytest.approx(result.fit.intercept)
    held = spark.read.parquet(f"{out}/holdout_predictions").count()
    assert held == M.test_rows(result.inputs).count()


def test_regularized_grid(spark, small_dir):
    out = Q.load_trend_regularized_grid(spark, small_dir).collect()
    assert len(out) == 12 and sum(r.is_best for r in out) == 1
    best = min(out, key=lambda r: r.avg_mae)
    assert best.is_best
    unregularized = [r.avg_mae for r in out if r.reg_param == 0.0]
    assert max(unregularized) - min(unregularized) <= 1e-6 * max(unregularized)
    assert all(r.avg_mae >= 0 for r in out)


def test_score_current_with_archive_model_against_numpy(spark, small_dir):
    from accesslens.operators import features as FT
    from accesslens.operators import parse as P
    from accesslens.sources import tables as T

    history = M.model_rows(P.stored_events(T.archive(spark, small_dir)))
    idx = FT.category_indexes(history)
    hist = FT.with_feature_array(FT.apply_indexes(history, idx)).collect()
    a = _design(hist)
    y = np.array([r.total_time_session for r in hist], dtype=float)
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    current = FT.with_feature_array(FT.apply_indexes(M.model_rows(Q._events(spark, small_dir)), idx)).collect()
    preds = _design(current) @ beta
    want = {}
    for r, p in zip(current, preds):
        want.setdefault(r.client_ip, []).append(p)
    got = {r.client_ip: r for r in Q.score_current_with_archive_model(spark, small_dir).collect()}
    assert set(got) == set(want)
    scale = max(1.0, float(np.abs(y).max()))
    for client, ps in want.items():
        assert got[client].rows == len(ps)
        assert abs(got[client].prediction - float(np.mean(ps))) <= 1e-4 * scale


def test_each_numeric_text_is_read_once(spark, small_dir):
    plan = M.model_rows(Q._events(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    for name in NUMERIC_FIELDS:
        assert len(re.findall(rf"try_cast\({name}#\d+ as double\)", plan)) == 1


def test_numbers_that_are_not_finite_are_null(spark):
    texts = ["1.5", "1e999", "-", "", "1d", None]
    rows = spark.createDataFrame([(n, *[text] * 7) for n, text in enumerate(texts)], ["n", *NUMERIC_FIELDS])
    found = FT.with_numbers(rows, "n").orderBy("n").collect()
    assert [set(row[:7]) for row in found] == [{1.5}, *[{None}] * 5]


def test_the_log_is_parsed_once_for_rows_and_labels(spark, small_dir, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def recorded(writer, *others, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        write(writer, *others, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    M.prepare(Q._events(spark, small_dir))
    assert sum(plan.count("AS _head#") for plan in plans) == 1


def test_texts_of_requests_are_written_once(spark, small_dir, monkeypatch):
    tables, write = [], DataFrameWriter.parquet

    def recorded(writer, *others, **options):
        tables.append(writer._df.columns)
        write(writer, *others, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    M.prepare(Q._events(spark, small_dir))
    assert sum("user_agent" in columns for columns in tables) == 1


def test_only_clients_without_any_valid_time_have_no_model_rows(spark):
    times = [("a", "2024-03-04T10:00:00Z"), ("a", "2024-03-04T27:00:00Z"), ("b", "2024-03-04T27:00:00Z"), (None, "2024-03-04T10:00:00Z")]
    rows = [(client, time, *["1"] * 7, "/", "x", "-", "-") for client, time in times]
    events = spark.createDataFrame(rows, ["client_ip", "time_created", *NUMERIC_FIELDS, *CATEGORICAL_FIELDS])
    mi = M.prepare(P.with_event_time(events), hold_out=False)
    assert [(r.client_ip, r.split, r.total_time_session) for r in mi.indexed.collect()] == [("a", "train", 0)] * 2
    assert mi.rows.count() == 2
    assert {r.frequency for r in mi.indexes.collect()} == {2}
