"""Approximate reports stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from accesslens.plans import queries as Q
from compare import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def _within(est, exact, tol=0.10, share=0.95):
    assert set(est) == set(exact)
    good = sum(1 for k in exact if abs(est[k] - exact[k]) <= tol * exact[k])
    assert good >= share * len(exact)
    assert min(est.values()) >= 1


def test_approx_url_visitors(spark, tables):
    est = {r[0]: r[1] for r in Q.approx_url_visitor_counts(spark, tables).collect()}
    exact = {r[0]: r[1] for r in Q.url_visitor_counts(spark, tables).collect()}
    _within(est, exact)


def test_approx_client_unique_urls(spark, tables):
    est = {r[0]: r[1] for r in Q.approx_client_unique_urls(spark, tables).collect()}
    exact = {r[0]: r[1] for r in Q.client_unique_urls(spark, tables).collect()}
    _within(est, exact)


def test_session_length_quantiles_rank(spark, tables):
    values = sorted(
        r[1] for r in Q.client_session_spans(spark, tables).where(F.col("total_time_session").isNotNull()).collect()
    )
    n = len(values)
    for row in Q.session_length_quantiles(spark, tables).collect():
        assert row.n == n
        lo = max(1, int(row.q * n - 0.01 * n) - 1)
        hi = min(n, int(row.q * n + 0.01 * n) + 2)
        assert row.value in values[lo - 1 : hi]


def test_top_urls_by_requests(spark, tables):
    events = Q._events(spark, tables)
    counts = {r[0]: r[1] for r in events.groupBy("req_url").count().collect()}
    total = sum(counts.values())
    top = Q.approx_top_urls_by_requests(spark, tables).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.est_requests - counts[r.req_url]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {u for u, c in counts.items() if c > kth + 0.002 * total}
    assert must <= {r.req_url for r in top}
