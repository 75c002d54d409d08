"""Visits from a stream: each reported once, whatever the micro-batches, and across a restart."""

import pytest
from pyspark.sql import functions as F

from accesslens.plans import queries as Q
from accesslens.plans.reference_sql import reference_sql
from accesslens.streaming import visits as V
from accesslens.streaming.lines import line_stream
from compare import assert_same, data_dir, duck
from lines import lines_df, render


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visits_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    assert_same(Q.streaming_finished_visits(spark, tables), duck(tables), reference_sql("streaming_finished_visits"))


def test_visits_are_reported_once_and_state_is_dropped(spark, small_dir, tmp_path):
    """Lines land in order of delivery, several files to an hour, and the job stops three times on the way."""
    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet")
    hours = sorted(r[0] for r in lines.select("batch_hour").distinct().collect())
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    reported, late = 0, 0
    cuts = [0, len(hours) // 3, len(hours) // 2, len(hours) - 1, len(hours)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        for hour in hours[start:end]:
            for part in (0, 1):
                rows = lines.where((F.col("batch_hour") == hour) & (F.abs(F.hash("value")) % 2 == part))
                rows.coalesce(1).write.mode("append").parquet(landing)
        V.report_finished_visits(spark, line_stream(spark, landing, max_files_per_trigger=5), out, checkpoint)
        seen = V.finished_visits(spark, out).count()
        assert seen >= reported
        reported = seen
    final = V.finished_visits(spark, out)
    still = V.open_visits(spark, checkpoint)
    whole = Q.streaming_finished_visits(spark, small_dir)
    assert sorted(map(tuple, final.unionByName(still).collect())) == sorted(map(tuple, whole.collect()))
    # All but the visits of the last hours have left the state.
    assert reported > 0 and still.where(F.col("visit_end") < F.lit(hours[-2]) - F.expr("INTERVAL 2 HOURS")).count() == 0
    late = V.late_lines(spark, out).agg(F.sum("late_lines")).first()[0]
    assert late == Q.late_line_report(spark, small_dir).count() > 0


def test_pieces_join_at_exactly_the_gap():
    assert V.joined_visits([(50, 60, 1), (0, 10, 2), (20, 20, 1), (71, 71, 1)], 10) == [(0, 20, 3), (50, 60, 1), (71, 71, 1)]


def test_clients_share_their_state(spark, tmp_path):
    """Made-up lines of 40 clients, an hour apart: no more pieces of state than groups, and no visit mixed up."""
    times = ["2024-01-01T00:10:00Z", "2024-01-01T00:40:00Z", "2024-01-01T01:20:00Z"]
    values = [render(time=time, client=f"192.0.2.{n}:80") for n in range(40) for time in times]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    lines_df(spark, values).write.parquet(landing)
    V.report_finished_visits(spark, line_stream(spark, landing), out, checkpoint, client_groups=3)
    assert 0 < spark.read.format("statestore").load(checkpoint).count() <= 3
    found = V.finished_visits(spark, out).unionByName(V.open_visits(spark, checkpoint))
    assert sorted((row.client_ip, row.requests) for row in found.collect()) == sorted(
        (f"192.0.2.{n}", requests) for n in range(40) for requests in (1, 2)
    )
