"""Encoding against tiktoken with the same ranks, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from accesslens.llm import bpe, queries

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(RANKS)


def made_up_texts():
    rng = random.Random(1)
    alphabet = "ab  \n\t'sé中文字 1234!?.-_ x 　🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 400))) for _ in range(500)]
    return texts + ["a" * 5000, "ab" * 3000, "中文" * 500, " " * 777 + "x", "=-" * 999, "\r\n \r\n x", " ", "", None]


def test_same_ids_as_tiktoken_and_round_trip(encoder):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ids, special_tokens={})
    texts = made_up_texts()
    packed = encoder.encode(texts)
    for text, ids in zip(texts, packed, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text or "")
    assert [b.decode() for b in encoder.decode(packed)] == [text or "" for text in texts]


def test_columns(spark):
    df = spark.createDataFrame([(1, "one two", "x"), (2, None, "y"), (3, "", None)], "doc_id int, text string, token_ids string")
    rows = bpe.with_decoded(spark, bpe.with_token_ids(spark, df, RANKS), RANKS).collect()
    assert [(r.doc_id, bytes(r.decoded)) for r in rows] == [(1, b"one two"), (2, b""), (3, b"")]
    assert bpe.with_token_ids(spark, df.limit(0), RANKS).count() == 0


def test_digests_encode_each_text_once(spark, tmp_path):
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = queries.token_digests(spark, str(tmp_path))
    assert digests._jdf.queryExecution().optimizedPlan().toString().count("encode(text#") < 2
    assert digests.first().decoded_sha256 == hashlib.sha256(b"one two").hexdigest()
