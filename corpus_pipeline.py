"""Prepares a document corpus for language-model training, in five stages.

Every stage takes the documents that the one before it left, and its decisions
take effect on them. ``run`` writes the result of each stage to the shared work
folder and reads it again, so a stop or a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import bpe, mixing, queries, repeats, simhash, toxicity
from accesslens.session import materialize
from accesslens.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier holds for toxic; empty texts and nulls stay."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return toxicity.with_toxicity(spark, docs, model, into="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest ``doc_id``, or any if none has one."""
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), spark, "numbered-documents")
    groups = simhash.near_duplicates(spark, rows.select(F.col("__row").alias("doc_id"), "text"), words=4, max_bits=4)
    placed = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    kept = placed.groupBy("component_id").agg(first).select(F.col("first.__row").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that stand earlier in the corpus; ``n_chars`` follows the text.

    A character that a cut splits is dropped. Documents stay even if nothing is left of them.
    """
    return repeats.with_repeats_cut(spark, docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents until each source has its target size; a document that is taken twice stands twice."""
    sized = docs.select("doc_id", F.array("source").alias("sources"), queries.word_count().alias("size"))
    taken, _ = mixing.mix(spark, sized)
    copies = taken.where("copies > 0").select(F.col("doc_id").alias("__id"), F.col("sources")[0].alias("__source"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return docs.join(copies, same).withColumn("__copy", times).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by its token ids, packed as four little-endian bytes each."""
    tokens = bpe.with_token_ids(spark, docs, bpe.read_ranks(queries.rank_file()))
    return tokens.withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint")).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
