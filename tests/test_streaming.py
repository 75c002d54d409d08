"""Streaming jobs: stopping and restarting gives the same final tables as one batch run."""

import os
import tempfile

from pyspark.sql import functions as F

from accesslens.operators import reports as R
from accesslens.plans import queries as Q
from accesslens.streaming import jobs as SJ
from accesslens.streaming.lines import line_stream
from compare import rows_of


def _landing(spark, small_dir, parts=4):
    """Splits the small line table into several files, landed in two rounds."""
    lines = spark.read.parquet(os.path.join(small_dir, "access_lines.parquet"))
    staged = tempfile.mkdtemp(prefix="landing-staged-")
    lines.repartition(parts, "source_file").write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    return staged, files, landing


def _land(staged, landing, names):
    for name in names:
        os.link(os.path.join(staged, name), os.path.join(landing, name))


def test_ingest_survives_restart(spark, small_dir):
    staged, files, landing = _landing(spark, small_dir)
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    half = len(files) // 2
    _land(staged, landing, files[:half])
    SJ.ingest_lines(spark, line_stream(spark, landing, max_files_per_trigger=1), f"{base}/s", f"{base}/q", f"{base}/c")
    _land(staged, landing, files[half:])
    final = SJ.ingest_lines(
        spark, line_stream(spark, landing, max_files_per_trigger=1), f"{base}/s", f"{base}/q", f"{base}/c"
    )
    expected = Q.parse_access_lines(spark, small_dir).count()
    assert final.count() == expected
    assert rows_of([tuple(r) for r in final.collect()], 6) == rows_of(
        [tuple(r) for r in Q.streaming_line_ingest(spark, small_dir).collect()], 6
    )


def test_aggregates_survive_restart(spark, small_dir):
    staged, files, landing = _landing(spark, small_dir)
    base = tempfile.mkdtemp(prefix="stream-agg-")
    half = len(files) // 2
    _land(staged, landing, files[:half])
    SJ.url_visitors(spark, line_stream(spark, landing, max_files_per_trigger=1), f"{base}/o", f"{base}/c")
    _land(staged, landing, files[half:])
    final = SJ.url_visitors(spark, line_stream(spark, landing, max_files_per_trigger=1), f"{base}/o", f"{base}/c")
    exact = R.url_visitors(Q._events(spark, small_dir))
    assert rows_of([tuple(r) for r in final.collect()], 6) == rows_of([tuple(r) for r in exact.collect()], 6)


def test_late_lines_lower_first_seen(spark, small_dir):
    staged, files, landing = _landing(spark, small_dir)
    base = tempfile.mkdtemp(prefix="stream-clients-")
    _land(staged, landing, files[-1:])
    SJ.client_activity(spark, line_stream(spark, landing), f"{base}/o", f"{base}/c")
    _land(staged, landing, files[:-1])
    final = SJ.client_activity(spark, line_stream(spark, landing), f"{base}/o", f"{base}/c")
    exact = Q.client_profile(spark, small_dir).where(F.col("first_seen").isNotNull())
    want = {r.client_ip: (r.requests, r.first_seen, r.total_time_session) for r in exact.collect()}
    got = {r.client_ip: (r.requests, r.first_seen, r.total_time_session) for r in final.collect()}
    assert got == want


def test_state_partitions_apply_to_the_first_start_only(spark, small_dir):
    staged, files, landing = _landing(spark, small_dir)
    base = tempfile.mkdtemp(prefix="stream-state-")
    _land(staged, landing, files)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = SJ.parse_error_counts(spark, line_stream(spark, landing), f"{base}/o", f"{base}/c", state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = os.listdir(os.path.join(base, "c", "state", "0"))
    assert sorted(int(p) for p in state if p.isdigit()) == [0, 1, 2]
    assert out.agg(F.sum("lines")).first()[0] == Q.parse_access_lines(spark, small_dir).count()


def test_streams_read_a_table_in_part_files(spark, small_dir, tmp_path):
    from accesslens.plans import queries as Q

    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "access_lines.parquet"))
    whole = {tuple(r) for r in Q.streaming_minute_load(spark, small_dir).collect()}
    assert whole and {tuple(r) for r in Q.streaming_minute_load(spark, str(tmp_path)).collect()} == whole
