"""Laws of the request store: append, upsert, hourly ingest and resume."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from accesslens.plans import ingest as I
from accesslens.plans import queries as Q
from accesslens.session import materialize
from accesslens.sources import store as ST
from accesslens.sources import tables as T
from lines import HOUR, lines_df, render


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ST.STORE_COLUMNS).collect())


def test_append_twice_doubles(spark, small_dir):
    path = tempfile.mkdtemp(prefix="store-append-")
    batch = I.parsed_batch(T.lines(spark, small_dir)).select(*ST.STORE_COLUMNS)
    ST.append_requests(batch, path)
    n = spark.read.parquet(path).count()
    ST.append_requests(batch, path)
    assert spark.read.parquet(path).count() == 2 * n


def test_upsert_is_idempotent_and_files_do_not_mix(spark, small_dir):
    path = tempfile.mkdtemp(prefix="store-upsert-")
    I.seed_store(spark, path, T.archive(spark, small_dir))
    batch = I.parsed_batch(T.lines(spark, small_dir))
    ST.upsert_files(spark, path, batch)
    once = _rows(T.read_store(spark, path))
    ST.upsert_files(spark, path, batch)
    assert _rows(T.read_store(spark, path)) == once
    assert once == _rows(Q.archive_batch_upsert(spark, small_dir))
    new_files = {r[0] for r in T.lines(spark, small_dir).select("source_file").distinct().collect()}
    stored = T.read_store(spark, path).where(F.col("source_file").isin(list(new_files)))
    assert stored.count() == T.lines(spark, small_dir).count()


def test_hour_by_hour_equals_backfill_and_replay_is_harmless(spark, small_dir):
    lines = T.lines(spark, small_dir)
    hours = sorted(r[0] for r in lines.select("batch_hour").distinct().collect())
    stepwise = tempfile.mkdtemp(prefix="store-hourly-")
    I.seed_store(spark, stepwise, T.archive(spark, small_dir))
    sizes = []
    for h in hours:
        I.ingest_batch(spark, stepwise, lines.where(F.col("batch_hour") == h))
        sizes.append(T.read_store(spark, stepwise).count())
    I.ingest_batch(spark, stepwise, lines.where(F.col("batch_hour") == hours[len(hours) // 2]))
    assert T.read_store(spark, stepwise).count() == sizes[-1]

    at_once = tempfile.mkdtemp(prefix="store-backfill-")
    I.seed_store(spark, at_once, T.archive(spark, small_dir))
    ledger = I.backfill(spark, at_once, lines).orderBy("batch_hour").collect()
    assert [r.store_rows for r in ledger] == sizes
    assert _rows(T.read_store(spark, stepwise)) == _rows(T.read_store(spark, at_once))


def test_resume_loads_nothing_twice(spark, small_dir):
    store = tempfile.mkdtemp(prefix="store-resume-")
    I.seed_store(spark, store, T.archive(spark, small_dir))
    manifest = T.manifest(spark, small_dir)
    first = I.resume_pending(spark, store, manifest, T.lines(spark, small_dir)).collect()
    assert first
    after = T.read_store(spark, store).count()
    second = I.resume_pending(spark, store, manifest, T.lines(spark, small_dir)).collect()
    assert second == []
    assert T.read_store(spark, store).count() == after
    loaded = I.current_manifest(spark, store, manifest).where(F.col("status") == "loaded")
    assert loaded.count() >= len(first) and loaded.where(F.col("loaded_at").isNull()).count() == 0


def test_file_delivered_again_under_another_hour_keeps_only_its_new_rows(spark):
    store = tempfile.mkdtemp(prefix="store-moved-")
    later = HOUR + dt.timedelta(hours=5)
    first = lines_df(spark, [render(), render(request="GET /b HTTP/1.1")], "moved.log")
    other = lines_df(spark, [render()], "stays.log", HOUR + dt.timedelta(hours=1))
    I.ingest_batch(spark, store, first.union(other))
    I.ingest_batch(spark, store, lines_df(spark, [render(request="GET /c HTTP/1.1")], "moved.log", later))
    stored = T.read_store(spark, store).select("source_file", "batch_hour", "request").collect()
    assert sorted((r.source_file, r.request) for r in stored) == [
        ("moved.log", "GET /c HTTP/1.1"),
        ("stays.log", "GET /a HTTP/1.1"),
    ]


def test_text_files_load_like_delivered_lines_in_batch_and_as_a_stream(spark):
    folder = Path(tempfile.mkdtemp(prefix="text logs+"))
    name = "node 1/access-2024010100.log"
    (folder / "node 1").mkdir()
    # Made-up lines with each kind of line end, and an empty one.
    (folder / name).write_bytes(f"{render()}\r\n\n{render(agent='é')}\r".encode())
    batch, stream = tempfile.mkdtemp(prefix="store-text-"), tempfile.mkdtemp(prefix="store-text-stream-")
    I.ingest_batch(spark, batch, T.read_log_files(spark, str(folder)))
    progress = tempfile.mkdtemp(prefix="progress-")
    for _ in range(2):
        I.ingest_log_stream(spark, stream, T.read_log_files(spark, str(folder), stream=True), progress)
    want = I.parsed_batch(lines_df(spark, [render(), "", render(agent="é")], name))
    assert _rows(T.read_store(spark, batch)) == _rows(T.read_store(spark, stream)) == _rows(want)


def test_incremental_timeline_refresh_equals_full_recompute(spark, small_dir):
    store = tempfile.mkdtemp(prefix="store-timeline-")
    I.seed_store(spark, store, T.archive(spark, small_dir))
    timeline, state = tempfile.mkdtemp(prefix="timeline-"), tempfile.mkdtemp(prefix="client-hours-")
    assert I.refresh_timeline(spark, store, timeline, state) is None
    lines = T.lines(spark, small_dir)
    hours = sorted(r[0] for r in lines.select("batch_hour").distinct().collect())
    for h in hours:
        written = ST.upsert_files(spark, store, I.parsed_batch(lines.where(F.col("batch_hour") == h)))
        rewritten = I.refresh_timeline(spark, store, timeline, state, written)
        assert set(written) <= set(rewritten)
    full = I.store_timeline(T.read_store(spark, store))
    got = sorted(tuple(r) for r in I.read_timeline(spark, timeline).collect())
    want = sorted(tuple(r) for r in full.select(*I.TIMELINE_SCHEMA.fieldNames()).collect())
    assert got == want


def test_release_work_dirs_removes_only_its_own_folders(spark, small_dir):
    import os

    from accesslens.session import materialize, release_work_dirs

    keep = tempfile.mkdtemp(prefix="not-ours-")
    df = materialize(T.lines(spark, small_dir).limit(5), spark, "scratch")
    assert df.count() == 5
    folder = os.path.dirname(df.inputFiles()[0].removeprefix("file:"))
    assert release_work_dirs(spark, [keep, folder]) == 1
    assert not os.path.exists(folder) and os.path.isdir(keep)


def test_json_lines_are_parsed_once_each(spark, tmp_path):
    made_up = ['{"elb":"a","n":1}', '{"elb":5}', "[1]", "", "{}"]
    (tmp_path / "made-up.log").write_text("\n".join(made_up) + "\n")
    rows = T.read_json_logs(spark, str(tmp_path))
    found = {(r.elb, r.other_fields, r.bad_line) for r in rows.collect()}
    assert found == {("a", '{"n":1}', None), ("5", None, None), (None, None, "[1]"), (None, None, ""), (None, None, None)}
    assert rows._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1


def test_a_load_writes_its_rows_only_to_the_store(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(ST, "materialize", lambda df, *_: written.append(df.columns) or df)
    store = str(tmp_path / "store")
    rows = lines_df(spark, [render(), render()])
    I.upsert_lines(spark, store, rows)
    I.upsert_lines(spark, store, rows)
    assert written == [["source_file"]] * 2
    assert T.read_store(spark, store).count() == 2


def test_timeline_moves_only_what_the_store_holds(spark):
    """Times and URLs are found after the rows are dealt out by hour; made-up line."""
    store = I.parsed_batch(lines_df(spark, [render()]))
    first = spark.createDataFrame([("192.0.2.1", HOUR)], "client_ip STRING, first_seen TIMESTAMP")
    plan = I.dealt_timeline(store, first)._jdf.queryExecution().optimizedPlan().toString()
    after, moved = plan.split("RebalancePartitions")
    assert "try_cast(time_created" in after and "regexp_extract(request" in after
    assert "try_cast(time_created" not in moved and "regexp_extract(request" not in moved


def test_plain_file_paths_are_not_decoded(spark, tmp_path):
    (tmp_path / "a+b.log").write_text("made-up line\n")
    rows = T.read_log_files(spark, str(tmp_path))
    assert [row.source_file for row in rows.collect()] == ["a+b.log"]
    assert "case when contains(" in rows._jdf.queryExecution().optimizedPlan().toString().lower()


def test_backfill_parses_lines_into_the_store_and_counts_files_once(spark, tmp_path, monkeypatch):
    """Made-up lines: two files of one hour, one of them unparsed, rows without a file, and rows without an hour."""
    store, staged = str(tmp_path / "store"), []
    later = HOUR + dt.timedelta(hours=1)
    I.ingest_batch(spark, store, lines_df(spark, [render()] * 3, "a.log").union(lines_df(spark, [render()], "old.log", later)))
    lines = lines_df(spark, [render(), "made up"], "a.log").union(lines_df(spark, ["made up"], "b.log"))
    lines = lines.union(lines_df(spark, [render()], None, later)).union(lines_df(spark, [render()], "c.log", None))

    def keep(df, spark, name):
        staged.append(df.columns)
        return materialize(df, spark, name)

    monkeypatch.setattr(I, "materialize", keep)
    ledger = {tuple(row) for row in I.backfill(spark, store, lines).collect()}
    assert ledger == {(None, 1, 1, 1, 6), (HOUR, 2, 3, 1, 6), (later, 0, 1, 1, 6)}
    assert not any("value" in columns for columns in staged)
    assert T.read_store(spark, store).count() == 6
