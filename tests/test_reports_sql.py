"""Table-level queries against their reference SQL in DuckDB."""

import pytest

from accesslens.plans import queries as Q
from accesslens.plans.reference_sql import reference_sql
from compare import assert_same, duck
from compare import data_dir

SESSION_QUERIES = [
    "parse_access_lines",
    "request_url_extract",
    "event_time_parse",
    "session_timeline",
    "mean_request_elapsed",
    "client_url_pairs",
    "url_visitor_counts",
    "top_visited_urls",
    "long_session_clients",
    "client_unique_urls",
    "client_session_spans",
    "mean_session_length",
    "longest_sessions",
    "client_profile",
    "client_request_features",
]


def test_ordered_timeline_order(spark, small_dir):
    df = Q.ordered_session_timeline(spark, small_dir)
    keys = [(r.client_ip, r.time_created) for r in df.select("client_ip", "time_created").collect()]
    assert keys == sorted(keys)
    assert df.count() == Q.session_timeline(spark, small_dir).count()


LOAD_AND_FEATURE_QUERIES = [
    "minute_url_load",
    "minute_url_load_12h_clock",
    "minute_load_totals",
    "model_input_rows",
    "client_split_assignment",
    "category_indexes",
    "indexed_model_input",
]

TREND_QUERIES = [
    "load_trend_fit",
    "load_trend_metrics",
    "load_detrend",
    "load_residual_series",
    "load_standardized",
    "load_scale_stats",
    "next_minute_load_forecast",
    "per_url_load_trends",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", TREND_QUERIES)
def test_trend_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(Q, name)(spark, tables)
    assert_same(df, duck(tables), reference_sql(name), rel=1e-6)


QUALITY_AND_STORE_QUERIES = [
    "unparsed_line_quarantine",
    "line_quality_by_file",
    "repeated_line_report",
    "late_line_report",
    "archive_parse_check",
    "batch_completeness_check",
    "resume_pending_batches",
    "archive_parsed_requests",
    "archive_batch_upsert",
    "hourly_batch_ingest",
    "rebuild_timeline_from_archive",
    "refresh_store_timeline",
    "full_history_client_spans",
    "full_history_url_visitors",
    "load_trend_model_job",
]

STREAMING_QUERIES = [
    "streaming_line_ingest",
    "streaming_minute_load",
    "streaming_client_activity",
    "streaming_url_visitors",
    "streaming_parse_error_counts",
]
