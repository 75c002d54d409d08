"""Outages and the visits they overlap, JSON logs, and files judged from two streams."""

import datetime as dt
import json
import random

import pytest

from accesslens.functions.fields import FIELD_NAMES
from accesslens.operators.overlaps import overlapping
from accesslens.plans import ingest as I
from accesslens.plans import queries as Q
from accesslens.sources import tables as T
from accesslens.streaming import jobs as SJ
from accesslens.streaming.lines import line_stream


@pytest.mark.parametrize("bin_minutes", [1, 60])
def test_overlapping_spans_pair_once(spark, bin_minutes):
    rng, start = random.Random(7), dt.datetime(2024, 1, 1)

    def spans(count):
        for n in range(count):
            first = start + dt.timedelta(seconds=30 * rng.randrange(600))
            yield n, first, first + dt.timedelta(seconds=30 * rng.choice([0, 1, 5, 200]))

    left, right = list(spans(40)), list(spans(50))
    pairs = overlapping(
        spark.createDataFrame(left, "a int, a1 timestamp, a2 timestamp"),
        spark.createDataFrame(right, "b int, b1 timestamp, b2 timestamp"),
        ("a1", "a2"), ("b1", "b2"), bin_minutes,
    )
    want = [(a, b) for a, a1, a2 in left for b, b1, b2 in right if a1 <= b2 and b1 <= a2]
    assert sorted((r.a, r.b) for r in pairs.collect()) == sorted(want)
    assert "Cartesian" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_json_logs_keep_every_line_and_field(spark, tmp_path):
    """Made-up lines of a log shipper whose fields changed, with broken ones between them."""
    whole = {name: f'{name} "é"\n\t' for name in FIELD_NAMES}
    early = {name: "1" for name in FIELD_NAMES[:15]}
    rows = [whole, whole | {"trace": "t 1", "n": 5, "more": {"b": [1, None]}}, early, {}]
    bad = ["", "not json", "[1]", '{"cut": ', "5", "null"]
    folder = tmp_path / "in" / "node a"
    folder.mkdir(parents=True)
    (folder / "x+1.log").write_text("\n".join([*map(json.dumps, rows), *bad]) + "\n")
    found = I.load_json_logs(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert len(found) == len(rows) + len(bad) and {r.source_file for r in found} == {"node a/x+1.log"}
    good = [r for r in found if r.bad_line is None]
    assert [{n: r[n] for n in FIELD_NAMES if r[n] is not None} for r in good] == [whole, whole, early, {}]
    assert [r.other_fields and json.loads(r.other_fields) for r in good] == [None, {"trace": "t 1", "n": 5, "more": {"b": [1, None]}}, None, None]
    assert sorted(r.bad_line for r in found if r.bad_line is not None) == sorted(bad)
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == len(bad)


def test_either_stream_may_run_ahead(spark, small_dir, tmp_path):
    want = sorted(map(tuple, Q.batch_completeness_check(spark, small_dir).collect()))
    lines, manifest = T.lines(spark, small_dir), T.manifest(spark, small_dir)
    for name, first, second in (("lines", lines, manifest), ("manifest", manifest, lines)):
        folders = {id(lines): str(tmp_path / name / "l"), id(manifest): str(tmp_path / name / "m")}
        for df in (first, second):
            df.limit(0).write.parquet(folders[id(df)])
        for df in (first, second):
            df.repartition(3).write.mode("append").parquet(folders[id(df)])
            declared = spark.readStream.schema(manifest.schema).option("maxFilesPerTrigger", 2).parquet(folders[id(manifest)])
            arriving = line_stream(spark, folders[id(lines)], max_files_per_trigger=2)
            found = SJ.file_completeness(spark, arriving, declared, f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/progress")
        assert sorted(map(tuple, found.collect())) == want
