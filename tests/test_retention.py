"""Stored visitor sketches, and files that the store no longer uses."""

import datetime as dt

import pytest

from accesslens.plans import ingest as I
from accesslens.plans import queries as Q
from accesslens.plans import visitor_sketches as VK
from accesslens.plans.reference_sql import reference_sql
from accesslens.sources import tables as T
from compare import assert_same, data_dir, duck
from lines import lines_df, render


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_visitors_are_near_the_exact_counts(spark, scale):
    tables = data_dir(scale)
    exact = {(day, url): n for day, url, n in duck(tables).execute(reference_sql("weekly_url_visitors")).fetchall()}
    found = {(r.day, r.req_url): r.visitors_7d for r in Q.weekly_url_visitors(spark, tables).collect()}
    assert found.keys() == exact.keys() and len(exact) > 50
    assert sum(abs(found[key] - n) <= 0.1 * n for key, n in exact.items()) >= 0.95 * len(exact)


def test_sketches_answer_other_ranges_and_follow_a_replaced_hour(spark, tmp_path):
    """Made-up visits: 300 clients an hour, of which 200 come back in the next one."""
    store, sketches = str(tmp_path / "store"), str(tmp_path / "sketches")
    start = dt.datetime(2024, 1, 1)

    def load(hour, clients):
        at = start + dt.timedelta(hours=hour)
        lines = [render(client=f"c{n}:1", time=f"{at:%Y-%m-%dT%H}:30:00.000000Z") for n in clients]
        hours = I.ingest_batch(spark, store, lines_df(spark, lines, f"file-{hour}", at))
        VK.refresh_sketches(spark, store, sketches, hours)

    def visitors(first, end):
        found = VK.visitors_between(spark, sketches, start + dt.timedelta(hours=first), start + dt.timedelta(hours=end))
        return found.first().visitors

    for hour in range(3):
        load(hour, range(100 * hour, 100 * hour + 300))
    assert visitors(0, 3) == pytest.approx(500, rel=0.05) and visitors(1, 2) == pytest.approx(300, rel=0.05)
    load(1, range(1000, 1010))
    assert visitors(1, 2) == 10 and visitors(0, 3) == pytest.approx(510, rel=0.05)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retention_matches_reference_sql(spark, scale):
    tables = data_dir(scale)
    assert_same(Q.archive_retention_job(spark, tables), duck(tables), reference_sql("archive_retention_job"))
