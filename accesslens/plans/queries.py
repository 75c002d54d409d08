"""Ready-made queries over a folder of log tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``access_lines.parquet`` (and, where named, ``request_archive.parquet`` and
``ingest_batches.parquet``), and returns a DataFrame. They read the whole
tables; the session time zone is set to UTC first.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.literals import literal_rows
from accesslens.models import linear as L
from accesslens.models import trend as TR
from accesslens.operators import features as FT
from accesslens.operators import load as LD
from accesslens.operators import anonymize as AN
from accesslens.operators import approx as A
from accesslens.operators import asof as AO
from accesslens.operators import behaviour as B
from accesslens.operators import funnel as FU
from accesslens.operators import parameters as PM
from accesslens.operators import outages as OU
from accesslens.operators import parse as P
from accesslens.operators import quality as Q_
from accesslens.operators import reports as R
from accesslens.operators import service as SV
from accesslens.operators import sessions as S
from accesslens.plans import ingest as I
from accesslens.plans import model_jobs as MJ
from accesslens.plans import modeling as M
from accesslens.plans import visitor_sketches as VK
from accesslens.session import ensure_utc, materialize, work_dir
from accesslens.sources import store as ST
from accesslens.sources import tables as T
from accesslens.streaming import jobs as SJ
from accesslens.streaming import lines as SL
from accesslens.streaming import visits as VS


def _events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    ensure_utc(spark)
    return P.request_events(T.lines(spark, tables_dir), keep)


# -- parsing ---------------------------------------------------------------


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split into its 17 fields (all '' when the layout does not match)."""
    ensure_utc(spark)
    return P.parse_requests(T.lines(spark, tables_dir))


def request_url_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, URL and protocol of each request field, '' unless it has exactly three tokens."""
    ensure_utc(spark)
    parsed = P.with_request_parts(P.parse_requests(T.lines(spark, tables_dir)))
    return parsed.select("value", "request", "method", "req_url", "protocol")


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's time as a UTC timestamp and whether it is a real instant."""
    ensure_utc(spark)
    return P.time_field_check(P.parse_requests(T.lines(spark, tables_dir)))


# -- sessions ----------------------------------------------------------------


def session_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its client's first-seen time and the elapsed time since."""
    return S.session_timeline(_events(spark, tables_dir))


def ordered_session_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session timeline sorted by client, then by the time string."""
    return S.ordered_timeline(session_timeline(spark, tables_dir))


def client_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline rows with each client's distinct-URL count and session length."""
    return S.client_features(_events(spark, tables_dir))


# -- reports -----------------------------------------------------------------


def mean_request_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seconds since first seen, over requests."""
    return R.mean_elapsed(_events(spark, tables_dir))


def client_url_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client paired once with each URL it requested."""
    return R.client_url_pairs(_events(spark, tables_dir))


def url_visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clients per URL."""
    return R.url_visitors(_events(spark, tables_dir))


def top_visited_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three URLs with the most distinct visitors."""
    return R.top_urls(R.url_visitors(_events(spark, tables_dir)), k=3)


def long_session_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose session ran past 18 rounded hours."""
    return R.long_clients(_events(spark, tables_dir), hours=18)


def client_unique_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct URLs per client."""
    return R.client_unique_urls(_events(spark, tables_dir))


def client_session_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's session length in seconds."""
    return R.client_spans(_events(spark, tables_dir))


def mean_session_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session length, each client counted once."""
    return R.mean_session_length(_events(spark, tables_dir))


def longest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest sessions."""
    return R.longest_sessions(_events(spark, tables_dir), k=10)


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per client."""
    return R.client_profile(_events(spark, tables_dir))


def client_url_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each client went from one URL to the next, in time order."""
    return S.url_transitions(_events(spark, tables_dir))


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions split at 30 minutes without a request, one row per session."""
    return S.gap_sessions(_events(spark, tables_dir), gap_minutes=30)

# -- load series -------------------------------------------------------------



def minute_url_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute and URL with the time index since 2015-07-22T00:00Z."""
    return LD.minute_url_load(_events(spark, tables_dir))


def minute_url_load_12h_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load series bucketed on a 12-hour clock without AM/PM."""
    return LD.minute_url_load(_events(spark, tables_dir), clock="12h")


def minute_load_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests in every minute of the observed span, zeros included."""
    return LD.minute_totals(LD.minute_url_load(_events(spark, tables_dir)))


# -- model inputs ------------------------------------------------------------


def model_input_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete numeric and categorical request features with both labels."""
    return M.model_rows(_events(spark, tables_dir))


def client_split_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deterministic 90/10 train/test split by client."""
    return FT.client_split(FT.clients_with_input(_events(spark, tables_dir)))


def category_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ranked index of each categorical value in the training rows."""
    rows = FT.with_split(M.model_rows(_events(spark, tables_dir)))
    return FT.category_indexes(rows.where(F.col("split") == "train"))


def indexed_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with category indexes and the eleven-feature array."""
    return M.prepare(_events(spark, tables_dir)).indexed


# -- load trend --------------------------------------------------------------


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.load_series(_events(spark, tables_dir))


def load_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slope of one least-squares line of per-cell counts on the time index."""
    return TR.line_terms(spark, M.trend(_series(spark, tables_dir)))


def load_trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R squared of the load trend on its own rows."""
    series = _series(spark, tables_dir)
    return TR.fit_metrics(series, M.trend(series))


def load_detrend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time index minus the predicted count, per cell, as the load program detrends."""
    series = _series(spark, tables_dir)
    out = TR.detrend(series, M.trend(series), of="minutes")
    return out.select("create_ts", "req_url", "minutes", "number_req", "close_detrend", "prediction")


def load_residual_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, the request count minus the fitted trend."""
    series = _series(spark, tables_dir)
    out = TR.detrend(series, M.trend(series), of="label")
    return out.select(
        "create_ts", "req_url", "minutes", "label", "prediction", F.col("close_detrend").alias("residual")
    )


def _standardized(spark: SparkSession, tables_dir: str):
    series = _series(spark, tables_dir)
    detrended = TR.detrend(series, M.trend(series), of="minutes")
    mean, std = TR.scale_stats(detrended, "close_detrend")
    return detrended, mean, std


def load_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detrended series centred on its mean and divided by its sample deviation."""
    detrended, mean, std = _standardized(spark, tables_dir)
    out = TR.standardize(detrended, "close_detrend", mean, std, "close_detrend_scale")
    return out.select("create_ts", "minutes", "number_req", "req_url", "close_detrend_scale")


def load_scale_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean and sample standard deviation used by the standardization."""
    _, mean, std = _standardized(spark, tables_dir)
    return literal_rows(spark, [(mean, std)], [("mean", "double"), ("std", "double")])


def load_trend_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validation of the trend over six candidates, scored by MAE."""
    _, rows = TR.cross_validate(_series(spark, tables_dir))
    return literal_rows(spark, rows, MJ.CV_COLUMNS)


def load_trend_regularized_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation over regularization strength and the lasso/ridge mix."""
    grid = {"regParam": [0.0, 0.01, 0.1, 1.0], "elasticNetParam": [0.0, 0.5, 1.0]}
    _, rows = TR.cross_validate(_series(spark, tables_dir), grid=grid)
    columns = [("reg_param", "double"), ("elastic_net_param", "double"), ("avg_mae", "double"), ("is_best", "boolean")]
    return literal_rows(spark, rows, columns)


def next_minute_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of total requests, and per second, for the minute after the last one."""
    totals = LD.minute_totals(LD.minute_url_load(_events(spark, tables_dir)))
    totals = materialize(totals, spark, "minute-totals")
    line = TR.fit_line(totals, "minutes", "number_req")
    nxt = totals.agg(F.max("create_ts").alias("last")).select(
        (F.col("last") + F.expr("INTERVAL 1 MINUTE")).alias("create_ts")
    )
    pred = line.predict(LD.minutes_since("create_ts"))
    return nxt.where(F.col("create_ts").isNotNull()).select(
        "create_ts",
        pred.alias("predicted_requests"),
        (pred / 60).alias("requests_per_sec"),
        F.lit(line.slope * 1440).alias("slope_per_day"),
    )


def per_url_load_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate request-count trend for each URL seen in two or more minutes."""
    series = LD.dated_cells(LD.minute_url_load(_events(spark, tables_dir)))
    return TR.per_group_lines(series)


# -- client models ------------------------------------------------------------

_UNIQUE = "num_unique_url_access"
_SPAN = "total_time_session"


def _client_model(spark: SparkSession, tables_dir: str, label: str):
    mi = M.prepare(_events(spark, tables_dir))
    return mi, M.fit_client_model(mi, label)


def unique_url_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and eleven coefficients of the distinct-URL regression."""
    _, fit = _client_model(spark, tables_dir, _UNIQUE)
    return L.coefficient_rows(spark, fit)


def session_length_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and eleven coefficients of the session-length regression."""
    _, fit = _client_model(spark, tables_dir, _SPAN)
    return L.coefficient_rows(spark, fit)


def unique_url_training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, RMSE, R squared, MAE and iterations of the distinct-URL regression."""
    mi, fit = _client_model(spark, tables_dir, _UNIQUE)
    return L.training_summary(M.train_rows(mi), fit, _UNIQUE)


def session_length_training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, RMSE, R squared, MAE and iterations of the session-length regression."""
    mi, fit = _client_model(spark, tables_dir, _SPAN)
    return L.training_summary(M.train_rows(mi), fit, _SPAN)


def unique_url_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label minus prediction per training row, distinct-URL regression."""
    mi, fit = _client_model(spark, tables_dir, _UNIQUE)
    return L.residual_rows(M.train_rows(mi), fit, _UNIQUE)


def session_length_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label minus prediction per training row, session-length regression."""
    mi, fit = _client_model(spark, tables_dir, _SPAN)
    return L.residual_rows(M.train_rows(mi), fit, _SPAN)


def unique_url_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the distinct-URL regression on held-out clients."""
    mi, fit = _client_model(spark, tables_dir, _UNIQUE)
    return L.holdout_metrics(M.test_rows(mi), fit, _UNIQUE)


def session_length_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the session-length regression on held-out clients."""
    mi, fit = _client_model(spark, tables_dir, _SPAN)
    return L.holdout_metrics(M.test_rows(mi), fit, _SPAN)


def predict_unique_urls_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One predicted number of distinct URLs per client."""
    mi, fit = _client_model(spark, tables_dir, _UNIQUE)
    return L.per_client_predictions(mi.indexed, fit, _UNIQUE)


def predict_session_length_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One predicted session length per client."""
    mi, fit = _client_model(spark, tables_dir, _SPAN)
    return L.per_client_predictions(mi.indexed, fit, _SPAN)


# -- data quality ------------------------------------------------------------


def unparsed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without the 17-field layout, per file, with counts and a reason; written to a quarantine table."""
    ensure_utc(spark)
    return materialize(Q_.unparsed_lines(T.lines(spark, tables_dir)), spark, "quarantine")


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: delivered, parsed, unparsed, repeated and bad-time lines."""
    ensure_utc(spark)
    return Q_.line_quality(T.lines(spark, tables_dir))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line values delivered more than once, with copies and files."""
    ensure_utc(spark)
    return Q_.repeated_lines(T.lines(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than an hour after the hour they record."""
    return Q_.late_lines(_events(spark, tables_dir, keep=("source_file", "batch_hour")))


def archive_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file and hour: rows whose stored fields disagree with a re-parse."""
    ensure_utc(spark)
    return Q_.archive_parse_check(T.archive(spark, tables_dir))


def batch_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files in the delivered hours: ok, missing or mismatched line counts."""
    ensure_utc(spark)
    return Q_.batch_completeness(I.latest_manifest(T.manifest(spark, tables_dir)), T.lines(spark, tables_dir))


# -- the request store -------------------------------------------------------


def _seeded_store(spark: SparkSession, tables_dir: str) -> str:
    path = work_dir(spark, "request-store")
    I.seed_store(spark, path, T.archive(spark, tables_dir))
    return path


def archive_parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after appending every parsed line once more (gzip Parquet, no de-duplication)."""
    ensure_utc(spark)
    path = work_dir(spark, "request-archive")
    ST.append_requests(T.archive(spark, tables_dir).select(*ST.STORE_COLUMNS), path)
    ST.append_requests(I.parsed_batch(T.lines(spark, tables_dir)).select(*ST.STORE_COLUMNS), path)
    return spark.read.schema(T.STORE_SCHEMA).parquet(path)


def archive_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with every delivered file replaced by its parsed lines, each file stored once."""
    ensure_utc(spark)
    path = _seeded_store(spark, tables_dir)
    I.upsert_lines(spark, path, T.lines(spark, tables_dir))
    return T.read_store(spark, path).select(*ST.STORE_COLUMNS)


def hourly_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads each delivery hour into a store partitioned by hour and reports every batch."""
    ensure_utc(spark)
    path = _seeded_store(spark, tables_dir)
    reports = work_dir(spark, "store-reports")
    return I.backfill(spark, path, T.lines(spark, tables_dir), reports_path=reports)


def resume_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landed files not yet loaded, marks them loaded, and reports each file."""
    ensure_utc(spark)
    path = _seeded_store(spark, tables_dir)
    return I.resume_pending(spark, path, T.manifest(spark, tables_dir), T.lines(spark, tables_dir))


def rebuild_timeline_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session timeline from the archive's stored fields, without re-parsing."""
    ensure_utc(spark)
    return S.session_timeline(P.stored_events(T.archive(spark, tables_dir)))


def _store_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return I.current_store(T.archive(spark, tables_dir), T.lines(spark, tables_dir))


def full_history_client_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client over archive and current lines: requests, first and last seen, session length."""
    summary = S.client_summary(I.store_events(_store_now(spark, tables_dir)))
    return summary.select("client_ip", "requests", "first_seen", "last_seen", "total_time_session")


def full_history_url_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per URL over archive and current lines, each file counted once."""
    return R.url_visitors(I.store_events(_store_now(spark, tables_dir)))


def refresh_store_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored timeline after merging the delivered lines into the archive store.

    The timeline is first built in full over the archive; after the upsert
    only the new batch hours and the hours of clients whose first-seen time
    moved are rewritten.
    """
    ensure_utc(spark)
    store = _seeded_store(spark, tables_dir)
    timeline, state = work_dir(spark, "store-timeline"), work_dir(spark, "client-hours")
    I.refresh_timeline(spark, store, timeline, state)
    hours = I.upsert_lines(spark, store, T.lines(spark, tables_dir))
    I.refresh_timeline(spark, store, timeline, state, hours)
    return I.read_timeline(spark, timeline)


def weekly_url_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's estimated distinct visitors over the last seven days, for every day, from stored sketches.

    The sketches are first built over the archive; the delivered lines then renew only the hours they touch.
    """
    ensure_utc(spark)
    store, sketches = _seeded_store(spark, tables_dir), work_dir(spark, "visitor-sketches")
    VK.refresh_sketches(spark, store, sketches)
    hours = I.upsert_lines(spark, store, T.lines(spark, tables_dir))
    VK.refresh_sketches(spark, store, sketches, hours)
    return VK.rolling_visitors(spark, sketches, days=7)


def archive_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per delivery hour before and after the store is cut to seven days.

    The delivered lines are loaded twice, as after a replay, so that replaced files are cleared away too.
    """
    ensure_utc(spark)
    store = _seeded_store(spark, tables_dir)
    for _ in range(2):
        I.upsert_lines(spark, store, T.lines(spark, tables_dir))
    return I.apply_retention(spark, store, keep=dt.timedelta(days=7), unused_for=dt.timedelta(0))


# -- streaming ---------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    # A stream reads folders. The pattern names the table whether it is one file or a folder of them.
    return SL.line_stream(spark, f"{T.table_path(tables_dir, T.ACCESS_LINES)[:-1]}[t]")


def streaming_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the log as a stream into a store, with a quarantine output and restartable progress."""
    base = work_dir(spark, "stream-ingest")
    return SJ.ingest_lines(
        spark, _stream(spark, tables_dir), f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint"
    )


def streaming_minute_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute, per-URL request counts maintained from the stream."""
    base = work_dir(spark, "stream-minute-load")
    return SJ.minute_load(spark, _stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")


def streaming_client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's activity maintained from the stream."""
    base = work_dir(spark, "stream-clients")
    return SJ.client_activity(spark, _stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")


def streaming_url_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per URL maintained from the stream."""
    base = work_dir(spark, "stream-visitors")
    return SJ.url_visitors(spark, _stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")


def streaming_parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse failures per landing file maintained from the stream."""
    base = work_dir(spark, "stream-parse-errors")
    return SJ.parse_error_counts(spark, _stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")


def streaming_finished_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits, reported once they are over; those still open at the end of the stream end with it."""
    base = work_dir(spark, "stream-visits")
    VS.report_finished_visits(spark, _stream(spark, tables_dir), base, f"{base}/checkpoint")
    return VS.finished_visits(spark, base).unionByName(VS.open_visits(spark, f"{base}/checkpoint"))


def streaming_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete files, found while the landing manifest and the lines both arrive as streams."""
    base, name = work_dir(spark, "stream-completeness"), T.table_path(tables_dir, T.INGEST_BATCHES)
    manifest = spark.readStream.schema(T.manifest(spark, tables_dir).schema).parquet(f"{name[:-1]}[t]")
    return SJ.file_completeness(spark, _stream(spark, tables_dir), manifest, f"{base}/out", f"{base}/checkpoint")


# -- approximate reports -----------------------------------------------------


def approx_url_visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per URL."""
    return A.approx_url_visitors(_events(spark, tables_dir))


def approx_client_unique_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per client."""
    return A.approx_client_unique_urls(_events(spark, tables_dir))


def session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length."""
    return A.session_length_quantiles(_events(spark, tables_dir))


def approx_top_urls_by_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested URLs with their request counts."""
    return A.top_urls_by_requests(_events(spark, tables_dir), k=20)


# -- whole jobs --------------------------------------------------------------


def load_trend_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load program: cross-validated trend, detrending, standardization and reports."""
    return MJ.load_trend_job(spark, _events(spark, tables_dir), work_dir(spark, "load-model")).standardized


def unique_url_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct-URL model program; returns its coefficients."""
    events = _events(spark, tables_dir)
    return MJ.client_model_job(spark, events, _UNIQUE, work_dir(spark, "unique-url-model")).coefficients


def session_length_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session-length model program; returns its coefficients."""
    events = _events(spark, tables_dir)
    return MJ.client_model_job(spark, events, _SPAN, work_dir(spark, "session-length-model")).coefficients


def score_current_with_archive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-length model trained on the archive, scoring the current fortnight's clients."""
    ensure_utc(spark)
    history = P.stored_events(T.archive(spark, tables_dir))
    return MJ.score_with_history(spark, history, _events(spark, tables_dir), _SPAN)


# -- client behaviour and service quality -------------------------------------


def client_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each client made within any 60 seconds, and when."""
    return B.peak_rate(_events(spark, tables_dir), seconds=60)


def client_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clients first seen on a day, how many returned on each later day, over the full history."""
    return B.retention_cohorts(I.store_events(_store_now(spark, tables_dir)))


def client_behaviour_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients in five groups of like behaviour."""
    profiles = R.client_profile(_events(spark, tables_dir))
    return MJ.behaviour_groups_job(spark, profiles, work_dir(spark, "behaviour-groups"))


def early_client_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session length and distinct URLs of each client, predicted from its first ten minutes."""
    return MJ.early_forecast_job(spark, _events(spark, tables_dir), work_dir(spark, "early-forecast"))


def page_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and response times per page."""
    return SV.page_latency(_events(spark, tables_dir))


def status_code_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of failing status codes per minute and backend."""
    ensure_utc(spark)
    return SV.status_rates(T.lines(spark, tables_dir))


def redelivered_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a replay of files that are already archived would keep, lose and add."""
    ensure_utc(spark)
    return Q_.redelivery_diff(T.archive(spark, tables_dir), T.lines(spark, tables_dir))


def load_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-minute forecast for every minute of the log, with both forecasts' errors written beside it."""
    totals = LD.minute_totals(LD.minute_url_load(_events(spark, tables_dir)))
    backtest = materialize(LD.forecast_backtest(totals), spark, "forecast-backtest")
    ST.write_table(LD.forecast_errors(backtest), work_dir(spark, "forecast-errors"))
    return backtest


def training_objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the training error of both client regressions falls with each solver step."""
    return MJ.objective_histories(
        spark, _events(spark, tables_dir), {_UNIQUE: "unique_urls", _SPAN: "session_length"}
    )


def score_lines_with_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every arriving line with both client regressions, trained on the archive, saved and loaded again."""
    base, stream = work_dir(spark, "saved-models"), _stream(spark, tables_dir)
    MJ.save_history_models(spark, P.stored_events(T.archive(spark, tables_dir)), [_UNIQUE, _SPAN], base)
    saved = {
        "predicted_unique_urls": MJ.load_client_model(spark, f"{base}/{_UNIQUE}"),
        "predicted_session_sec": MJ.load_client_model(spark, f"{base}/{_SPAN}"),
    }
    return SJ.score_lines(spark, stream, saved, f"{base}/scores", f"{base}/checkpoint")


def last_good_before_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed answer of a backend with the last good one before it, which shows when trouble began."""
    return AO.last_good_before_failure(_events(spark, tables_dir))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each client got from cart to payment to confirmation; the clients per step are written beside it."""
    funnel = materialize(FU.checkout_funnel(_events(spark, tables_dir)), spark, "checkout-funnel")
    ST.write_table(FU.clients_by_step(funnel), work_dir(spark, "clients-by-step"))
    return funnel


def url_parameter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the query-string parameters that clients send and the commonest value of each."""
    return PM.parameter_report(_events(spark, tables_dir))


def traffic_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients by day, backend and status class, with all subtotals."""
    ensure_utc(spark)
    return SV.traffic_subtotals(T.lines(spark, tables_dir))


def outage_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits that each backend outage touched, hit and ended; the clients hit are written beside it."""
    ensure_utc(spark)
    impact, clients = OU.outage_impact(SV.with_backend(T.lines(spark, tables_dir)))
    ST.write_table(clients, work_dir(spark, "clients-hit"))
    return impact


def anonymized_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the log for outside analysts: pseudonyms for addresses, no query strings, no rare values.

    The secret behind the pseudonyms comes from the environment variable ``LOG_EXPORT_SECRET``.
    Without it each export gets a random one, and its pseudonyms match no other export.
    """
    secret = os.environ.get("LOG_EXPORT_SECRET") or secrets.token_hex(32)
    return materialize(AN.anonymized(_events(spark, tables_dir), secret.encode()), spark, "log-export")
