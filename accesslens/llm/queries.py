"""The text operators applied to the whole tables of a folder.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import bpe, domain_scores, html_text, mixing, repeats, shingle_join, simhash, sketches, topk, toxicity, vector_codes
from accesslens.session import materialize
from accesslens.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def rank_file() -> str:
    """The vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: token count and digests of both results."""
    ranks = bpe.read_ranks(rank_file())
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.with_token_ids(spark, documents, ranks).select("doc_id", "token_ids")
    # Decoding in the same plan would encode every text a second time.
    encoded = materialize(encoded, spark, "token-ids")
    return bpe.with_decoded(spark, encoded, ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, searched exactly among all."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return topk.top_k(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256.0)


def domain_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near every document is to those labelled as good, against the whole corpus."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return domain_scores.with_domain_score(spark, documents, target=good)


def word_count(text: str = "text") -> Column:
    """Words of a text, which end at ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix with weighted sources takes from every document."""
    documents = _table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", F.array("source").alias("sources"), word_count().alias("size"))
    taken, targets = mixing.mix(spark, sized)
    rows = [(source, size, target) for source, (size, target) in targets.items()]
    plan = spark.createDataFrame(rows, "source STRING, source_size BIGINT, target DOUBLE")
    return taken.join(F.broadcast(plan), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = html_text.with_main_text(spark, pages).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    grouped = simhash.near_duplicates(spark, _table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels that aren't held out."""
    documents = _table(spark, tables_dir, "documents")
    scored = toxicity.with_toxicity(spark, documents.select("doc_id", "text"), toxicity_model(spark, documents, tables_dir))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.Model:
    return toxicity.fit(spark, documents, _table(spark, tables_dir, "labels").where(~_held_out()))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last quarter comes from the next document."""
    documents = sketches.with_sketch(_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    quarter = "CAST(length(text) div 4 AS INT)"
    edited = F.expr(f"concat(left(text, length(text) - {quarter}), left(next_text, {quarter}))")
    both = sketches.with_sketch(
        sketches.with_next(documents, ["text", "sketch"]).withColumn("edited", edited), "edited", "edited_sketch"
    )
    return both.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that stand earlier in the corpus."""
    left = repeats.without_repeats(spark, _table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of eight hex pairs, with its error, that of its label and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes.compress(spark, vectors, parts=8, entries=16, rounds=6, scale=4096.0)
    coded = materialize(coded, spark, "coded-vectors")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its shingles and the group of documents that share 85% of them."""
    return shingle_join.similar_documents(spark, _table(spark, tables_dir, "documents"), words=4, percent=85)
