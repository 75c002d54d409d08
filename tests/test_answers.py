"""Last good answers, checkout steps, query parameters and traffic subtotals."""

import datetime as dt
import random

import pytest

from accesslens.operators import asof, funnel
from accesslens.operators.parameters import parameter_report
from accesslens.plans import queries as Q
from accesslens.plans.reference_sql import reference_sql
from compare import assert_same, data_dir, duck

START = dt.datetime(2024, 3, 4, 10)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["last_good_before_failure", "checkout_funnel", "traffic_subtotals"])
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same(getattr(Q, name)(spark, tables), duck(tables), reference_sql(name))


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600])
def test_last_before_matches_a_plain_search(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows = [(rng.choice("ab"), START + dt.timedelta(milliseconds=500 * rng.randrange(60)), f"r{n}") for n in range(150)]
    marks = [(rng.choice("abc"), START + dt.timedelta(milliseconds=500 * rng.randrange(60)), f"m{n}") for n in range(40)]
    left, right = (spark.createDataFrame(side, "k string, at timestamp, v string") for side in (rows, marks))
    found = asof.with_last_before(left, right, ["k"], "at", "v", ("last", "mark"), bucket_seconds).collect()
    want = []
    for key, at, value in rows:
        before = [(when, mark) for k, when, mark in marks if k == key and when < at]
        last = max((when for when, _ in before), default=None)
        want.append((key, at, value, last, min((mark for when, mark in before if when == last), default=None)))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_steps_match_a_plain_search(spark):
    """Four made-up steps in dense and random order, two clients."""
    rng = random.Random(5)
    rows = [(rng.choice("ab"), START + dt.timedelta(minutes=rng.randrange(400)), rng.choice("1234")) for _ in range(70)]
    df = spark.createDataFrame([*rows, ("c", START, "2"), ("a", None, "1")], "client_ip string, create_date timestamp, s string")
    found = funnel.furthest_steps(df, [df.s == step for step in "1234"], minutes=12)
    want = {}
    for client, start, step in rows:
        if step == "1":
            at, reached = start, 1
            for following in "234":
                later = [t for c, t, s in rows if c == client and s == following and at < t <= start + dt.timedelta(minutes=12)]
                if not later:
                    break
                at, reached = min(later), reached + 1
            want[client] = min(want.get(client, (0, start, at)), (-reached, start, at))
    assert {r.client_ip: (-r.furthest_step, r.started_at, r.reached_at) for r in found.collect()} == want


def test_parameters_are_decoded_and_counted(spark):
    """Made-up URLs with broken and repeated parameters."""
    urls = [
        "/s?q=red+shoe&q=a&&x", "/s?q=red%20shoe", "/s?%71=red shoe&x=", "/s?q=a?b=c&é=%C3%A9", "/s?%C3%A9=é",
        "/s?q=100%&z=%zz+1", "/s?z=%FF+", "/s?z=%EF%BF%BD", "/s?", "/s", "", "/t?=5&=5",
    ]
    df = spark.createDataFrame([(url,) for url in urls], "req_url string")
    found = {(r.page, r.parameter): tuple(r)[2:] for r in parameter_report(df).collect()}
    assert found == {
        ("/s", "q"): (5, 4, "red shoe", 3), ("/s", "x"): (2, 1, "", 2), ("/s", "é"): (2, 1, "é", 2),
        ("/s", "z"): (3, 3, "%FF+", 1), ("/t", ""): (1, 1, "5", 2),
    }
