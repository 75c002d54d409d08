"""How much more a text resembles a target corpus than the background, by cross-entropy difference.

Two word-pair models, one of the target texts and one of the background, share one
vocabulary and the same smoothing, so only the texts they were counted on tell them
apart. A document's score is its mean loss per word under the target model minus that
under the background model: the lower, the closer to the target.

Every distinct word and pair has a count of its own, by a 64-bit hash. Documents are
worked on in blocks. A block sends its distinct words and pairs, dealt by hash, to be
added up with those of all others, and gets back the totals of just these. So no task
holds all counts, and a frequent word arrives once from each block, not from each text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize

# Weight, in words seen, of the single-word model in the pair model and of a uniform one in that.
PRIOR = 20.0
BLOCK_WORDS = 1_500_000
# Words and pairs are dealt by hash to one share for so many blocks, and to 2**LEAST_BITS at least.
BLOCKS_PER_SHARE, LEAST_BITS = 8, 7
_ROLES = ("target", "background")


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, the first bytes of all before the second ones: mostly small, they pack well so."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(numbers) else b""


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = pa.decompress(data, 8 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<i8").ravel()


def _block(ids: list[int | None], sizes: list[int], words: list[str]) -> pa.RecordBatch:
    """One row with all documents of a block: their words as numbers, and the hash of each distinct word."""
    codes, distinct = pd.factorize(np.array(words, object))
    return pa.RecordBatch.from_pydict({
        "block": pa.array([uuid.uuid4().bytes]),
        "doc_ids": pa.array([ids], pa.list_(pa.int64())),
        "sizes": pa.array([np.array(sizes, np.int64).tobytes()]),
        "codes": pa.array([_packed(codes)]),
        "hashes": pa.array([pd.util.hash_array(distinct, categorize=False).tobytes() if words else b""]),
    })


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, words = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            own = (text.as_py() or "").lower().split()
            if ids and len(words) + len(own) > BLOCK_WORDS:
                yield _block(ids, sizes, words)
                ids, sizes, words = [], [], []
            ids.append(doc_id)
            sizes.append(len(own))
            words += own
        if ids:
            yield _block(ids, sizes, words)


class _Terms:
    """The distinct words and pairs of a block in the order of their shares, and where they stand."""

    def __init__(self, row: dict, bits: int) -> None:
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        n, hashes = int(self.sizes.sum()), np.frombuffer(row["hashes"], np.uint64)
        self.words = _unpacked(row["codes"], n)
        self.follows = np.ones(n, bool)  # whether a word has one before it in its text
        self.follows[(self.sizes.cumsum() - self.sizes)[self.sizes > 0]] = False
        self.after = np.flatnonzero(self.follows)
        pairs, self.pairs = np.unique(self.words[self.after - 1] * len(hashes) + self.words[self.after], return_inverse=True)
        first, second = np.divmod(pairs, max(1, len(hashes)))
        mixed = hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]
        self.n_words, self.hashes = len(hashes), np.concatenate([hashes, mixed])
        share = (self.hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
        self.order = np.argsort(share, kind="stable")  # words stay before pairs
        self.ends = np.bincount(share, minlength=1 << bits).cumsum()
        self.words_in_share = np.bincount(share[: self.n_words], minlength=1 << bits)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each word and pair stands in the chosen documents, in the order of the shares."""
        counted = np.repeat(chosen, self.sizes)
        words = np.bincount(self.words[counted], minlength=self.n_words)
        pairs = np.bincount(self.pairs[counted[self.after]], minlength=len(self.hashes) - self.n_words)
        return np.concatenate([words, pairs])[self.order]


def _shares(blocks: pa.Table, members: pa.Table, bits: int) -> pa.Table:
    """The words and pairs of a block with their counts; every share gets a row from every block."""
    row = blocks.to_pylist()[0]
    terms = _Terms(row, bits)
    found = {
        "share": pa.array(range(1 << bits), pa.int32()),
        "block": pa.array([row["block"]] * (1 << bits)),
        "n_words": pa.array(terms.words_in_share, pa.int64()),
        "hashes": pa.array([x.tobytes() for x in np.split(terms.hashes[terms.order], terms.ends[:-1])]),
    }
    for role in _ROLES:
        chosen = np.zeros(len(terms.sizes), bool)
        chosen[members.filter(pc.equal(members["role"], role))["at"].to_numpy()] = True
        found[role] = pa.array([_packed(x) for x in np.split(terms.counts(chosen), terms.ends[:-1])])
    return pa.table(found)


def _totals(rows: pa.Table) -> pa.Table:
    """For each block the totals of its words and pairs in one share, and how many words that share has in all."""
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["hashes"]]
    ends = np.cumsum([len(x) for x in hashes])[:-1]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    is_word = np.zeros(len(distinct), bool)
    for own, n_words in zip(np.split(at, ends), rows["n_words"].to_pylist(), strict=True):
        is_word[own[:n_words]] = True
    found = {"share": rows["share"], "block": rows["block"], "distinct": pa.array([int(is_word.sum())] * len(rows), pa.int64())}
    for role in _ROLES:
        counts = np.concatenate([_unpacked(x.as_py(), len(own)) for x, own in zip(rows[role], hashes, strict=True)])
        sums = np.bincount(at, counts, len(distinct)).astype(np.int64)
        found[f"{role}_words"] = pa.array([int(sums[is_word].sum())] * len(rows), pa.int64())
        found[role] = pa.array([_packed(x) for x in np.split(sums[at], ends)])
    return pa.table(found)


def _losses(terms: _Terms, counts: np.ndarray, total: float, distinct: int) -> np.ndarray:
    """Negative log probability of each word after the one before it, or alone at the start of a text."""
    alone = ((counts[: terms.n_words] + PRIOR / max(1, distinct)) / (total + PRIOR))[terms.words]
    chance, before = alone.copy(), terms.words[terms.after - 1]
    chance[terms.after] = (counts[terms.n_words :][terms.pairs] + PRIOR * alone[terms.after]) / (counts[before] + PRIOR)
    return -np.log(chance)


def _scored(blocks: pa.Table, totals: pa.Table, bits: int) -> pa.Table:
    row, totals = blocks.to_pylist()[0], totals.sort_by("share")
    terms, distinct = _Terms(row, bits), sum(totals["distinct"].to_pylist())
    text, n_docs = np.repeat(np.arange(len(terms.sizes)), terms.sizes), len(terms.sizes)
    seen = {role: sum(totals[f"{role}_words"].to_pylist()) for role in _ROLES}
    in_share, means = np.diff(terms.ends, prepend=0), []
    for role in _ROLES:
        counts = np.empty(len(terms.hashes))
        counts[terms.order] = np.concatenate([_unpacked(x.as_py(), n) for x, n in zip(totals[role], in_share, strict=True)])
        # Both models count as if they had seen as many words as the target, so that neither gains from more text.
        scale = seen["target"] / seen[role] if seen[role] else 1.0
        losses = _losses(terms, counts * scale, seen[role] * scale, distinct)
        means.append(np.bincount(text, losses, n_docs) / np.maximum(terms.sizes, 1))
    none = terms.sizes == 0
    return pa.table({
        "doc_id": pa.array(row["doc_ids"], pa.int64()),
        "n_words": pa.array(terms.sizes),
        "target_loss": pa.array(means[0], mask=none),
        "background_loss": pa.array(means[1], mask=none),
        "score": pa.array(means[0] - means[1]),
    })


def with_domain_score(
    spark: SparkSession, documents: DataFrame, target: DataFrame, background: DataFrame | None = None
) -> DataFrame:
    """``doc_id``, ``n_words``, the mean losses ``target_loss`` and ``background_loss``, and ``score``, their difference.

    ``target`` and ``background`` hold the ``doc_id`` of the documents that each model
    is counted on; the background is all of them by default. Every document gets a
    score, also one that neither model has seen. A text without words, or a null, has
    no losses and the score 0.
    """
    schema = "block BINARY, doc_ids ARRAY<BIGINT>, sizes BINARY, codes BINARY, hashes BINARY"
    blocks = materialize(documents.select("doc_id", "text").mapInArrow(_blocks, schema), spark, "word-blocks")
    bits = max(LEAST_BITS, (blocks.count() // BLOCKS_PER_SHARE).bit_length())
    places = blocks.select(F.col("block").alias("of"), F.posexplode("doc_ids").alias("at", "doc_id"))

    def members(role: str, ids: DataFrame | None) -> DataFrame:
        chosen = places if ids is None else places.join(ids.select("doc_id"), "doc_id", "left_semi")
        return chosen.select("of", "at", F.lit(role).alias("role"))

    # Both steps need whole blocks by their key, so that one exchange of them serves both.
    by_block = blocks.groupBy("block")
    totals = (
        by_block.cogroup(members("target", target).union(members("background", background)).groupBy("of"))
        .applyInArrow(
            lambda own, chosen: _shares(own, chosen, bits),
            "share INT, block BINARY, n_words BIGINT, hashes BINARY, target BINARY, background BINARY",
        )
        .groupBy("share")
        .applyInArrow(
            _totals,
            "share INT, block BINARY, distinct BIGINT, target_words BIGINT, target BINARY,"
            " background_words BIGINT, background BINARY",
        )
    )
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(
        lambda own, found: _scored(own, found, bits),
        "doc_id BIGINT, n_words BIGINT, target_loss DOUBLE, background_loss DOUBLE, score DOUBLE",
    )
