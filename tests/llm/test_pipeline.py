"""The corpus pipeline over a small folder of tables and over its odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, path), spark, "test")
        counts.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5] > 0
    assert docs.where("n_tokens IS NULL").count() == 0


def test_each_source_takes_its_own_rows_of_a_shared_id(spark):
    rows = [(n if n else None, source, "word " * 10) for n in range(100) for source in "abc"]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = corpus_pipeline.mixed(spark, docs, "").groupBy("doc_id", "source").count().collect()
    assert max(row["count"] for row in taken) == 2
    assert abs(sum(row["count"] for row in taken) - 1.5 * len(rows)) <= 2


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = {name: " ".join(f"{name}{n}" for n in range(40)) for name in "abc"}
    rows = [(None, "a"), (7, "a"), (5, "a"), (None, "b"), (None, "b"), (5, "c")]
    docs = spark.createDataFrame([(n, texts[name]) for n, name in rows], "doc_id long, text string")
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((row.text[0], row.doc_id) for row in left) == [("a", 5), ("b", None), ("c", 5)]
