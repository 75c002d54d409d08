"""Properties: rendering then parsing returns the fields; counting laws between reports."""

import gzip
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.functions.fields import FIELD_NAMES
from accesslens.operators import parse as P
from accesslens.operators import reports as R
from accesslens.operators import sessions as S
from accesslens.plans import queries as Q
from accesslens.sources import tables as T
from lines import lines_df

# Made-up field values: tokens without whitespace, quoted fields without double quotes.
token = st.text(st.characters(blacklist_categories=("Z", "C")), min_size=1, max_size=12)
quoted = st.text(st.characters(blacklist_categories=("C",), blacklist_characters='"'), max_size=20)
port = st.integers(1, 65535).map(str)


@st.composite
def field_sets(draw):
    f = {name: draw(token) for name in FIELD_NAMES}
    f["client_port"] = draw(port)
    f["backend_port"] = draw(port)
    f["request"] = draw(quoted)
    f["user_agent"] = draw(quoted)
    return f


def render_fields(f):
    return (
        f"{f['time_created']} {f['elb']} {f['client_ip']}:{f['client_port']} "
        f"{f['backend_ip']}:{f['backend_port']} {f['request_processing_time']} "
        f"{f['backend_processing_time']} {f['response_processing_time']} {f['elb_status_code']} "
        f"{f['backend_status_code']} {f['received_bytes']} {f['sent_bytes']} "
        f'"{f["request"]}" "{f["user_agent"]}" {f["ssl_cipher"]} {f["ssl_protocol"]}'
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(field_sets(), min_size=1, max_size=40))
def test_render_then_parse_round_trips(spark, rows):
    values = [render_fields(f) for f in rows]
    parsed = P.parse_requests(lines_df(spark, values)).collect()
    by_value = {}
    for r in parsed:
        by_value.setdefault(r.value, r)
    for f, v in zip(rows, values):
        got = by_value[v].asDict()
        # A client or backend token may itself hold a colon; the split is at the last one.
        for name in FIELD_NAMES:
            if name in ("client_ip", "client_port", "backend_ip", "backend_port"):
                continue
            assert got[name] == f[name], name
        assert f"{got['client_ip']}:{got['client_port']}" == f"{f['client_ip']}:{f['client_port']}"
        assert got["client_port"] == f["client_port"]


def test_counting_laws(spark, odd_dir):
    events = Q._events(spark, odd_dir)
    pairs = R.client_url_pairs(events).count()
    assert R.url_visitors(events).agg(F.sum("hits_session")).first()[0] == pairs
    assert R.client_unique_urls(events).agg(F.sum("num_unique_url_access")).first()[0] == pairs
    features = S.client_features(events)
    assert features.count() == events.count()
    per_client = features.groupBy("client_ip").agg(
        F.count_distinct("num_unique_url_access").alias("a"),
        F.count_distinct(F.coalesce(F.col("total_time_session"), F.lit(-1))).alias("b"),
    )
    assert per_client.where((F.col("a") > 1) | (F.col("b") > 1)).count() == 0
    series = Q.minute_url_load(spark, odd_dir)
    assert series.agg(F.sum("number_req")).first()[0] == events.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = T.lines(spark, small_dir)
    a = sorted(tuple(r) for r in R.client_profile(P.request_events(lines)).collect())
    b = sorted(tuple(r) for r in R.client_profile(P.request_events(lines.repartition(3))).collect())
    assert a == b


def test_shuffle_join_paths_match_broadcast_paths(spark, odd_dir):
    from accesslens.operators import features as FT

    events = Q._events(spark, odd_dir)
    broadcast = sorted(tuple(r) for r in S.client_features(events).collect())
    rows = FT.model_input_rows(S.client_features(events))
    idx = FT.category_indexes(rows)
    a = sorted(tuple(r) for r in FT.apply_indexes(rows, idx).collect())
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        features = S.client_features(events)
        assert "SortMergeJoin" in features._jdf.queryExecution().executedPlan().toString()
        shuffled = sorted(tuple(r) for r in features.collect())
        b = sorted(tuple(r) for r in FT.apply_indexes(rows, idx).collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert broadcast == shuffled
    assert a == b


# Made-up, mostly malformed lines from the characters that decide the layout.
junk_char = st.sampled_from(list('ab1.:-" '))


@st.composite
def near_lines(draw):
    base = render_fields(draw(field_sets()))
    chars = list(base)
    for _ in range(draw(st.integers(0, 3))):
        pos = draw(st.integers(0, len(chars)))
        op = draw(st.sampled_from(["insert", "delete", "replace"]))
        if op == "insert":
            chars.insert(pos, draw(junk_char))
        elif chars and pos < len(chars):
            if op == "delete":
                del chars[pos]
            else:
                chars[pos] = draw(junk_char)
    return "".join(chars)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(near_lines(), st.text(junk_char, max_size=60)), min_size=1, max_size=60))
def test_parse_agrees_with_a_plain_regex_match(spark, values):
    import re

    from accesslens.functions.fields import LOG_LINE_PATTERN

    pattern = re.compile(LOG_LINE_PATTERN)
    got = {}
    for r in P.parse_requests(lines_df(spark, values)).collect():
        got[r.value] = tuple(r[f] for f in FIELD_NAMES)
    for v in values:
        m = pattern.match(v)
        want = m.groups() if m else ("",) * len(FIELD_NAMES)
        assert got[v] == want, v


def test_hot_client_split_by_adaptive_skew_join(spark, small_dir):
    from lines import render as render_line

    # Made-up traffic: one client sends more than a third of all lines.
    base = T.lines(spark, small_dir)
    n = base.count()
    hot = [render_line(client="203.0.113.9:4000", time=f"2024-03-05T{h:02d}:{m:02d}:00.000000Z",
                       request=f"GET /p{m % 7} HTTP/1.1") for h in range(24) for m in range(0, 60, 2)]
    hot_df = lines_df(spark, hot * max(1, n // len(hot)))
    events = P.request_events(base.unionByName(hot_df))
    want = sorted(tuple(r) for r in S.client_features(events).collect())
    settings_ = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings_}
    try:
        for k, v in settings_.items():
            spark.conf.set(k, v)
        df = S.client_features(events)
        got = sorted(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == want
    assert "skew=true" in plan


def test_fields_equal_the_groups_of_the_pattern(spark):
    """Made-up lines with quotes, colons and line breaks where they are and aren't allowed."""
    import random
    import re

    from accesslens.functions.fields import LOG_LINE_PATTERN
    from accesslens.operators.parse import parse_requests

    rng = random.Random(9)

    def token(letters='ab:"-1'):
        return "".join(rng.choices(letters, k=rng.randint(1, 5)))

    lines = []
    for _ in range(4000):
        addresses = [rng.choice([f"{token()}:{token()}", token(), "a::", "::b", "a:b::", ":::"]) for _ in range(2)]
        quoted = [f'"{rng.choice(["", "GET /a HTTP/1.1", " x  y ", "é:"])}"' for _ in range(2)]
        parts = [token(), token(), *addresses, *(token() for _ in range(7)), *quoted, token(), token()]
        lines.append(" ".join(parts) + rng.choice([""] * 12 + [" ", "\n", "\r", " x"]))
        if rng.random() < 0.1:
            lines[-1] = lines[-1].replace(" ", rng.choice(["  ", "\t"]), 1)
    pattern = re.compile(LOG_LINE_PATTERN)
    want = {line: match.groups() if (match := pattern.match(line)) else ("",) * 17 for line in lines}
    assert 500 < sum(any(groups) for groups in want.values()) < len(want)
    found = parse_requests(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert len(found) == len(lines)
    for row in found:
        assert tuple(row)[1:] == want[row.value], row.value
