"""Top-k search against a sort of all scores."""

import random

from accesslens.llm.topk import top_k


def test_against_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [float(x) for x in rng.choices([0, 0, 1, -3], k=3)]) for i in range(60)]
    odd = [(100, None), (101, [float("nan"), 1.0]), (104, [None, 1.0]), (102, [1.0]), (103, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    found = top_k(spark, df, df.where("vec_id % 7 = 0 OR vec_id > 99"), 3, 2.0, block_rows=8).collect()
    full = {i: [int(2 * x) for x in [*(v or []), 0, 0, 0][:3]] for i, v in rows + odd if i not in (100, 101, 104)}
    queries = [i for i in full if i % 7 == 0 or i > 99]
    assert {r.query_id for r in found} == set(queries)
    for query in queries:
        best = sorted((-sum(a * b for a, b in zip(full[query], full[i], strict=True)), i) for i in full if i != query)[:3]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]


def test_fewer_candidates_than_k_and_empty_tables(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, vector array<float>")
    assert top_k(spark, df, df, 5).count() == 6
    assert top_k(spark, df.limit(0), df.limit(0), 5).count() == 0


def test_rows_that_share_an_id_are_one_neighbour(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    df = spark.createDataFrame(rows + rows[::2] + [(3, [40.0, 1.0])], "vec_id long, vector array<float>")
    found = top_k(spark, df, df.where("vec_id IN (2, 4)"), 5, 1.0, block_rows=4).collect()
    for query in (2, 4):
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        best = [(3, 40), (11, 11), (10, 10), (9, 9), (8, 8)]
        assert got == [(n + 1, i, query * x + 1) for n, (i, x) in enumerate(best)]


def test_blocks_of_vectors_are_never_broadcast(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, vector array<float>")
    found = top_k(spark, df, df, 2, block_rows=4)
    assert found.count() == 40
    assert "Broadcast" not in found._jdf.queryExecution().toString()
