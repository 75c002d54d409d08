"""Targets, flows and the choice of documents."""

import random

from accesslens.llm import mixing as M


def test_targets_stop_at_twice_the_source():
    targets = M.share_out({"b": 100, "a": 10, None: 1000, "c": 100})
    assert targets["a"] == 20 and abs(sum(targets.values()) - 1.5 * 1210) < 1e-6
    assert all(targets[s] <= 2 * size for s, size in {"b": 100, "c": 100, None: 1000}.items())
    assert M.share_out({}) == {}


def test_overlapping_sources_fill_quotas_with_fresh_words_first():
    sets = {("a",): 100, ("a", "b"): 100, ("b",): 50}
    flow = M.route(sets, {"a": 150, "b": 100})
    given = {s: sum(f.get(s, 0) for f in flow.values()) for s in "ab"}
    assert given == {"a": 150, "b": 100}
    assert all(sum(f.values()) <= sets[s] for s, f in flow.items())  # nothing is repeated without need
    flow = M.route(sets, {"a": 300, "b": 150})
    assert sum(sum(f.values()) for f in flow.values()) == 450
    assert all(sum(f.values()) <= 2 * sets[s] for s, f in flow.items())


def test_documents_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice(["a", "b", None, "c"])], rng.choice([0, 3, 20, 20, 300])) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    for fill_rows in (10_000, 20):
        taken, targets = M.mix(spark, df, fill_rows=fill_rows)
        got = taken.collect()
        assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
        for source, (_, target) in targets.items():
            assert abs(sum(r["size"] * r.copies for r in got if r.sources == [source]) - target) <= 300
        assert sorted(got) == sorted(M.mix(spark, df.repartition(3), fill_rows=fill_rows)[0].collect())
    assert M.mix(spark, df.limit(0))[0].count() == 0


def test_large_ids_stay_whole_beside_a_null_id(spark):
    rows = [(2**60 + n, ["a"], 4) for n in range(5)] + [(None, ["a"], 4), (1, ["b"], 100)]
    df = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long").coalesce(1)
    taken, targets = M.mix(spark, df, weights=(1, 1), share=0.5)
    taken = taken.where("sources[0] = 'a'").collect()
    assert len(taken) == 6 and len({r.doc_id for r in taken}) == 6
    assert abs(sum(r["size"] * r.copies for r in taken) - targets["a"][1]) <= 4
