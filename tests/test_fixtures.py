"""Hand-computed cases: parser edge cases, a small timeline, the trend line and the index."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from accesslens.functions.fields import FIELD_NAMES
from accesslens.models import trend as TR
from accesslens.operators import features as FT
from accesslens.operators import load as LD
from accesslens.operators import parse as P
from accesslens.operators import reports as R
from accesslens.operators import sessions as S
from lines import lines_df, render

# Each case changes one thing in the base line; the lines are made up for the test.
PARSER_CASES = [
    ("plain", render(), True, {"req_url": "/a", "client_ip": "192.0.2.1", "client_port": "5001"}),
    ("no tls", render(tls="- -"), True, {"ssl_cipher": "-", "ssl_protocol": "-"}),
    ("ipv6", render(client="2001:db8::1:5001"), True, {"client_ip": "2001:db8::1", "client_port": "5001"}),
    ("empty agent", render(agent=""), True, {"user_agent": ""}),
    ("negative times", render(times="-1 -1 -1"), True, {"request_processing_time": "-1"}),
    ("sent dash", render(bytes="0 -"), True, {"sent_bytes": "-"}),
    ("four tokens", render(request="GET /a b HTTP/1.1"), True, {"req_url": ""}),
    ("bad time", render(time="garbage"), True, {"time_created": "garbage"}),
    ("no backend", render(backend="-"), False, {}),
    ("quote in agent", render(agent='Agent "x" 1'), False, {}),
    ("trailing space", render() + " ", False, {}),
    ("extra field", "h2 " + render(), False, {}),
    ("empty", "", False, {}),
    ("unicode url", render(request="GET /café/中 HTTP/1.1"), True, {"req_url": "/café/中"}),
]


@pytest.mark.parametrize("name,line,parses,expected", PARSER_CASES, ids=[c[0] for c in PARSER_CASES])
def test_parser_edge_cases(spark, name, line, parses, expected):
    events = P.request_events(lines_df(spark, [line]))
    row = events.first().asDict()
    assert row["value"] == line
    if not parses:
        assert all(row[f] == "" for f in FIELD_NAMES)
        assert row["req_url"] == "" and row["create_date"] is None
    for key, value in expected.items():
        assert row[key] == value
    if name == "bad time":
        assert row["create_date"] is None
    if name == "plain":
        assert row["create_date"] == dt.datetime(2024, 1, 1, 1, 5, 0, 900000)


def test_numeric_casts_drop_dash_rows(spark):
    rows = [render(times="-1 -1 -1"), render(bytes="0 -")]
    features = S.client_features(P.request_events(lines_df(spark, rows)))
    out = FT.model_input_rows(features).collect()
    assert len(out) == 1 and out[0]["request_processing_time"] == -1.0


# A small timeline whose answers were worked out by hand (all on 2024-01-01).
TIMELINE = [
    ("192.0.2.1", "01:05:00.900000", "/a", 0, 0, 0),
    ("192.0.2.1", "01:05:01.100000", "/a", 1, 0, 0),
    ("192.0.2.1", "01:05:30.000000", "/b", 30, 1, 0),
    ("192.0.2.1", "13:05:00.000000", "/a", 43200, 720, 12),
    ("192.0.2.2", "00:00:00.000000", "/a", 0, 0, 0),
    ("192.0.2.2", "18:30:00.000000", "/a?x=1", 66600, 1110, 19),
    ("192.0.2.3", "00:00:00.000000", "/a", 0, 0, 0),
    ("192.0.2.3", "18:29:59.000000", "/b", 66599, 1110, 18),
    ("192.0.2.4", "12:00:00.000000", "/a", 0, 0, 0),
]


@pytest.fixture(scope="module")
def timeline_events(spark):
    values = [
        render(client=f"{ip}:5001", time=f"2024-01-01T{t}Z", request=f"GET {url} HTTP/1.1")
        for ip, t, url, *_ in TIMELINE
    ]
    return P.request_events(lines_df(spark, values))


def test_timeline_elapsed(timeline_events):
    got = sorted(
        (r.client_ip, r.time_created[11:26], r.req_url, r.elapsed_sec, r.elapsed_min, r.elapsed_hr)
        for r in S.session_timeline(timeline_events).collect()
    )
    assert got == sorted(TIMELINE)


def test_timeline_reports(timeline_events):
    assert R.mean_elapsed(timeline_events).first()[0] == pytest.approx(176430 / 9)
    assert R.mean_session_length(timeline_events).first()[0] == pytest.approx(44099.75)
    visitors = {r.req_url: r.hits_session for r in R.url_visitors(timeline_events).collect()}
    assert visitors == {"/a": 4, "/b": 2, "/a?x=1": 1}
    assert [r.client_ip for r in R.long_clients(timeline_events, 18).collect()] == ["192.0.2.2"]
    uniques = {r.client_ip: r.num_unique_url_access for r in R.client_unique_urls(timeline_events).collect()}
    assert [uniques[f"192.0.2.{i}"] for i in range(1, 5)] == [2, 2, 2, 1]
    spans = {r.client_ip: r.total_time_session for r in R.client_spans(timeline_events).collect()}
    assert [spans[f"192.0.2.{i}"] for i in range(1, 5)] == [43200, 66600, 66599, 0]


def test_load_series_clocks(timeline_events):
    assert LD.minute_url_load(timeline_events).count() == 7
    twelve = LD.minute_url_load(timeline_events, clock="12h")
    assert twelve.count() == 5
    a = {
        (r.create_ts.hour, r.create_ts.minute): r.number_req
        for r in twelve.where(F.col("req_url") == "/a").collect()
    }
    assert a[(1, 5)] == 3 and a[(12, 0)] == 3


@pytest.fixture(scope="module")
def trend_rows(spark):
    return spark.createDataFrame(
        [(float(m), lab) for m, lab in zip(range(5), [2, 4, 5, 4, 5])], "minutes double, label long"
    )


def test_trend_fixture(trend_rows):
    line = TR.fit_line(trend_rows)
    assert line.slope == pytest.approx(0.6) and line.intercept == pytest.approx(2.8)
    m = TR.fit_metrics(trend_rows, line).first()
    assert m.mae == pytest.approx(0.64) and m.rmse == pytest.approx(0.692820, abs=1e-6)
    assert m.r2 == pytest.approx(0.6)
    detrended = TR.detrend(trend_rows, line, of="label").orderBy("minutes")
    assert [round(r.close_detrend, 6) for r in detrended.collect()] == [-0.8, 0.6, 1.0, -0.6, -0.2]
    _, std = TR.scale_stats(detrended)
    assert std == pytest.approx(0.774597, abs=1e-6)
    by_time = TR.detrend(trend_rows, line, of="minutes").orderBy("minutes")
    assert [round(r.close_detrend, 6) for r in by_time.collect()] == [-2.8, -2.4, -2.0, -1.6, -1.2]
    assert line.intercept + line.slope * 5 == pytest.approx(5.8)


def test_trend_cross_validation_law(trend_rows, spark):
    rows = spark.createDataFrame(
        [(f"u{i % 3}", float(i), (i * 7) % 5 + i // 4) for i in range(40)], "req_url string, minutes double, label long"
    ).withColumn("create_ts", F.timestamp_seconds(F.col("minutes") * 60))
    model, cv = TR.cross_validate(rows)
    maes = [r[2] for r in cv]
    assert len(cv) == 6 and sum(r[3] for r in cv) == 1
    assert max(maes) - min(maes) <= 1e-6 * max(maes)
    best = TR.best_line(model)
    exact = TR.fit_line(rows)
    assert best.slope == pytest.approx(exact.slope, rel=1e-6)
    assert best.intercept == pytest.approx(exact.intercept, rel=1e-6)


def test_single_minute_trend(spark):
    rows = spark.createDataFrame([(3.0, 2), (3.0, 4)], "minutes double, label long")
    line = TR.fit_line(rows)
    assert line.slope == 0.0 and line.intercept == pytest.approx(3.0)


def test_category_index_order_and_unseen(spark):
    train = spark.createDataFrame([(v,) for v in "cbac"], "ssl_cipher string")
    idx = FT.category_indexes(train, ["ssl_cipher"])
    got = {r.value: (r.frequency, r.category_index) for r in idx.collect()}
    assert got == {"c": (2, 0), "a": (1, 1), "b": (1, 2)}
    rows = spark.createDataFrame([("a",), ("z",)], "ssl_cipher string")
    out = {r.ssl_cipher: r.ssl_cipher_index for r in FT.apply_indexes(rows, idx, ["ssl_cipher"]).collect()}
    assert out == {"a": 1.0, "z": 3.0}


def test_reports_on_lines_without_valid_times(spark):
    # Made-up junk lines: nothing parses, so every time is NULL.
    events = P.request_events(lines_df(spark, ["", "junk line", render(time="2024-13-45T99:00:00Z")]))
    assert R.mean_elapsed(events).first()[0] is None
    spans = R.client_spans(events).collect()
    assert all(r.total_time_session is None for r in spans)
    assert R.long_clients(events).count() == 0
    assert R.longest_sessions(events).count() == 0
    m = R.mean_session_length(events).first()
    assert m.avg_session_sec is None and m.sessions == 0
    assert LD.minute_totals(LD.minute_url_load(events)).count() == 0
    timeline = S.session_timeline(events).collect()
    assert len(timeline) == 3 and all(r.elapsed_sec is None for r in timeline)


def test_distributed_ranking_matches_window_ranking(spark):
    from accesslens.operators.ranking import ordered_position

    rows = [(f"g{i % 3}", f"v{i:03d}", (i * 37) % 11) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, v string, f long")
    order = [F.desc("f"), F.asc("v")]
    window = Window.partitionBy("g").orderBy(*order)
    small = {(r.g, r.v): r.pos - 1 for r in df.withColumn("pos", F.row_number().over(window)).collect()}
    spread = ordered_position(df, "g", order, "pos", partitions=5).collect()
    assert {(r.g, r.v): r.pos for r in spread} == small
    assert sorted(small.values()) == sorted(list(range(40)) * 3)


def test_gap_sessions_against_brute_force(spark, small_dir):
    import pandas as pd

    from accesslens.plans import queries as Q

    events = Q._events(spark, small_dir)
    got = S.gap_sessions(events, 30).toPandas()
    pdf = events.where(F.col("create_date").isNotNull()).select("client_ip", "create_date").toPandas()
    rows = []
    for client, grp in pdf.groupby("client_ip"):
        times = sorted(grp["create_date"])
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > pd.Timedelta(minutes=30):
                rows.append((client, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        rows.append((client, start, prev, n))
    want = sorted((c, s.to_pydatetime(), e.to_pydatetime(), n) for c, s, e, n in rows)
    have = sorted(
        (r.client_ip, r.session_start.to_pydatetime(), r.session_end.to_pydatetime(), r.requests)
        for r in got.itertuples()
    )
    assert have == want


def test_gap_sessions_boundary(spark):
    # Made-up requests: exactly 30 minutes apart stays one session, a microsecond more splits.
    times = ["00:00:00.000000", "00:30:00.000000", "01:00:00.000001", "01:00:30.000000"]
    values = [render(time=f"2024-01-01T{t}Z") for t in times]
    out = S.gap_sessions(P.request_events(lines_df(spark, values)), 30).orderBy("session_start").collect()
    assert [r.requests for r in out] == [2, 2]
    assert out[0].duration_sec == 1800 and out[1].session_no == 2


def test_mean_elapsed_sums_do_not_overflow(spark):
    from decimal import Decimal

    # A made-up summary of one client with more rows than a 64-bit sum of epoch seconds allows.
    n = 120_000_000_000
    first = dt.datetime(2024, 3, 4)
    summary = spark.createDataFrame(
        [("198.18.0.10", n, first, Decimal(n) * Decimal(1709510400) + Decimal(n) * 3600)],
        "client_ip string, valid_rows long, first_seen timestamp, sum_epoch_sec decimal(38,0)",
    )
    assert R.mean_elapsed_of(summary).first()[0] == pytest.approx(3600.0)


def test_late_lines_boundary(spark):
    from accesslens.operators import quality as QL

    # Made-up deliveries of one 10:30 request in three later batches.
    line = render(time="2024-01-01T10:30:00.000000Z")
    rows = []
    for hour in (11, 12, 10):
        rows += lines_df(spark, [line], f"landing/test/h{hour}.log", dt.datetime(2024, 1, 1, hour)).collect()
    df = spark.createDataFrame(rows, lines_df(spark, []).schema)
    events = P.request_events(df, keep=("source_file", "batch_hour"))
    late = QL.late_lines(events).collect()
    assert [(r.source_file, r.delay_hours) for r in late] == [("landing/test/h12.log", 2)]


def test_timeline_can_drop_unparsed_lines(spark):
    values = [render(), "", "junk"]
    events = P.request_events(lines_df(spark, values))
    assert S.session_timeline(events).count() == 3
    assert S.session_timeline(events, keep_unparsed=False).count() == 1


def test_split_rows_by_key_and_by_row(spark):
    rows = spark.createDataFrame([(f"c{i % 50}", i) for i in range(1000)], "client_ip string, v long")
    train, test = FT.split_rows(rows)
    assert train.count() + test.count() == 1000
    both = train.select("client_ip").intersect(test.select("client_ip"))
    assert both.count() == 0
    t2, h2 = FT.split_rows(rows, key=None)
    assert t2.count() + h2.count() == 1000


def test_url_transitions_against_brute_force(spark, odd_dir):
    from collections import Counter

    from accesslens.plans import queries as Q

    events = Q._events(spark, odd_dir)
    got = {(r.client_ip, r.from_url, r.to_url): r.transitions for r in S.url_transitions(events).collect()}
    rows = events.where(F.col("create_date").isNotNull()).select("client_ip", "req_url", "create_date", "value").collect()
    by_client = {}
    for r in rows:
        by_client.setdefault(r.client_ip, []).append((r.create_date, r.value, r.req_url))
    want = Counter()
    for client, items in by_client.items():
        items.sort(key=lambda t: (t[0], t[1]))
        for (_, _, a), (_, _, b) in zip(items, items[1:]):
            want[(client, a, b)] += 1
    assert got == dict(want)
    for bucket in ("second", "hour"):
        other = S.url_transitions(events, bucket=bucket).collect()
        assert {(r.client_ip, r.from_url, r.to_url): r.transitions for r in other} == got


def test_fields_of_odd_form_are_not_read(spark):
    """Deliberately malformed lines, times and numbers, made up for this test."""
    from accesslens.functions.fields import event_time, to_double

    for end in ("\r", "\n"):
        row = P.parse_requests(lines_df(spark, [render() + end])).first()
        assert all(row[name] == "" for name in FIELD_NAMES)
    times = spark.createDataFrame([("12:30:00",), ("2024",), ("2024-03-05",), ("2024-03-05T01:02:03.5Z",)], "t string")
    assert [r[0] is not None for r in times.select(event_time("t")).collect()] == [False, False, False, True]
    numbers = spark.createDataFrame([("1.5d",), ("200f",), ("0x1p3",), ("NaN",), ("-",), ("1.5",), ("-2e3",)], "n string")
    assert [r[0] for r in numbers.select(to_double("n")).collect()] == [None] * 5 + [1.5, -2000.0]


def test_clients_with_input_are_those_of_the_model_rows(spark, odd_dir):
    from accesslens.plans import queries as Q

    events = Q._events(spark, odd_dir)
    joined = FT.model_input_rows(S.client_features(events)).select("client_ip").distinct()
    assert sorted(joined.collect()) == sorted(FT.clients_with_input(events).collect())
