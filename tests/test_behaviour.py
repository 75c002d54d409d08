"""Client behaviour, service quality and the models that are saved and loaded again."""

import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.operators import behaviour as B
from accesslens.operators import parse as P
from accesslens.operators import service as SV
from accesslens.plans import model_jobs as MJ
from accesslens.plans import modeling as M
from accesslens.plans import queries as Q
from accesslens.plans.reference_sql import reference_sql
from accesslens.sources import tables as T
from compare import assert_same, data_dir, duck
from lines import lines_df, render


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name",
    ["client_peak_rate", "client_retention_cohorts", "redelivered_file_diff", "status_code_rates", "load_forecast_backtest"],
)
def test_query_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same(getattr(Q, name)(spark, tables), duck(tables), reference_sql(name), rel=1e-6)


def test_burst_across_a_minute_and_its_open_end(spark):
    times = ["00:00:59.000000", "00:01:30.000000", "00:01:58.999999", "00:01:59.000000", "00:09:00.000000"]
    lines = lines_df(spark, [render(time=f"2024-01-01T{t}Z") for t in times])
    (row,) = B.peak_rate(P.request_events(lines)).collect()
    assert (row.peak_requests, row.peak_start.second) == (3, 59)


def test_page_latency_percentiles_are_latencies_of_near_rank(spark, small_dir):
    events = P.request_events(T.lines(spark, small_dir))
    report = {r.page: r for r in SV.page_latency(events).collect()}
    assert sum(r.requests for r in report.values()) == events.count()
    by_page = {}
    for r in events.collect():
        times = [float(t) if t not in ("", "-") else -1 for t in (r[n] for n in SV.PROCESSING_TIMES)]
        by_page.setdefault(r.req_url.split("?")[0], []).extend([sum(times)] if min(times) >= 0 else [])
    assert by_page.keys() == report.keys()
    for page, values in by_page.items():
        row, n = report[page], len(values)
        assert row.timed_requests == n
        if not n:
            assert row.mean_sec is None and row.p50_sec is None
            continue
        assert row.mean_sec == pytest.approx(statistics.fmean(values))
        values.sort()
        for q, got in ((0.5, row.p50_sec), (0.95, row.p95_sec), (0.99, row.p99_sec)):
            low, high = max(0, int(q * n - 0.01 * n) - 1), min(n - 1, int(q * n + 0.01 * n))
            assert values[low] - 1e-9 <= got <= values[high] + 1e-9


def test_saved_model_predicts_as_the_job_that_saved_it(spark, small_dir):
    events, root = P.request_events(T.lines(spark, small_dir)), tempfile.mkdtemp(prefix="saved-model-")
    job = MJ.client_model_job(spark, events, "total_time_session", root)
    want = sorted(r[0] for r in job.inputs.indexed.select(job.fit.predict()).collect())
    scored = MJ.with_predictions(events, {"p": MJ.load_client_model(spark, root)})
    assert scored.count() == events.count()
    # The job leaves out clients without a single valid time, as they have no session length.
    dated = events.where("create_date IS NOT NULL").select("client_ip").distinct()
    got = sorted(r.p for r in scored.where("p IS NOT NULL").join(dated, "client_ip", "left_semi").select("p").collect())
    assert got == pytest.approx(want)


def test_stream_scores_every_line(spark, small_dir):
    out = Q.score_lines_with_saved_models(spark, small_dir)
    assert out.count() == T.lines(spark, small_dir).count()
    assert out.where("client_ip = '' AND predicted_session_sec IS NOT NULL").count() == 0


def test_objective_falls_from_half_the_label_variance_to_the_least_squares_error(spark, small_dir):
    steps = Q.training_objective_history(spark, small_dir).where("model = 'session_length'").orderBy("iteration").collect()
    rows = M.train_rows(M.prepare(P.request_events(T.lines(spark, small_dir))))
    values = [r.objective for r in steps]
    assert [r.iteration for r in steps] == list(range(len(steps)))
    assert values[0] == pytest.approx(rows.agg(F.var_pop("total_time_session")).first()[0] / 2)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(values, values[1:]))
    least = Q.session_length_training_summary(spark, small_dir).first().rmse ** 2 / 2
    assert values[-1] - least <= 0.001 * values[0]


def test_behaviour_groups_are_full_and_equal_clients_share_one(spark, small_dir):
    groups = Q.client_behaviour_groups(spark, small_dir)
    profile = Q.client_profile(spark, small_dir).where("total_time_session IS NOT NULL")
    assert groups.count() == profile.count()
    assert [r.group_id for r in groups.select("group_id").distinct().orderBy("group_id").collect()] == [1, 2, 3, 4, 5]
    alike = profile.join(groups, "client_ip").groupBy("requests", "num_unique_url_access", "total_time_session")
    assert alike.agg(F.count_distinct("group_id").alias("n")).where("n > 1").count() == 0


def test_early_forecast_covers_all_dated_clients(spark, small_dir):
    out = Q.early_client_forecast_job(spark, small_dir)
    spans = Q.client_session_spans(spark, small_dir).where("total_time_session IS NOT NULL")
    assert out.join(spans, (out.client_ip == spans.client_ip) & (out.actual_session_sec == spans.total_time_session)).count() == out.count()
    train = out.where("split = 'train'").agg(F.avg(F.col("actual_session_sec") - F.col("predicted_session_sec"))).first()[0]
    assert abs(train) < 1e-3
