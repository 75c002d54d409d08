"""Byte-level BPE encoding and decoding of text columns.

A text is split by a regular expression; every match is encoded on its own.
Matches that are not in a worker's cache are encoded together: they are sorted
into padded matrices by length, and in every round each row merges its leftmost
pair of lowest rank. A row loses one column per round, so the matrix narrows as
its rows do, and finished rows leave it.

Token ids travel as one binary value per text, four little-endian bytes per id,
which is also how training files store them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a visible character always starts a new match of SPLIT_PATTERN,
# so the parts between such spaces can be encoded, and cached, separately.
_PART = re.compile(r" (?=\S)")
_CACHED_PARTS = 500_000
_CELLS = 1 << 19
_LONG = 96
_NONE = np.int32(2**31 - 1)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(merged) * 3).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ids = np.full(1 << bits, _NONE, np.int32)
        keys = self._key(left, right)
        slots, waiting = self._home(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self._keys[slots[waiting]] == -1]
            taken, first = np.unique(slots[free], return_index=True)
            self._keys[taken], self._ids[taken] = keys[free[first]], merged[free[first]]
            waiting = waiting[self._keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 31) | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids; the largest 32-bit integer where the pair does not merge."""
        keys = self._key(left, right)
        slots = self._home(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._ids[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ids[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class Encoder:
    """Encodes and decodes with one vocabulary, given as the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        rows = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in rows}
        self._whole = {token: rank.to_bytes(4, "little") for token, rank in self.ids.items()}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        pairs = [
            (left, right, merged)
            for token, merged in self.ids.items()
            for cut in range(1, len(token))
            if (left := self.ids.get(token[:cut])) is not None and (right := self.ids.get(token[cut:])) is not None
        ]
        self._pairs = PairTable(*np.array(pairs or [(0, 0, _NONE)], np.int32).T)
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(SPLIT_PATTERN)
        self._parts: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text; no ids for a null."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(_PART.split(text) if text else [])
            size += len(text or "")
            if size > 1_000_000:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[list[str]]) -> list[bytes]:
        if len(self._parts) > _CACHED_PARTS:
            self._parts.clear()
        firsts = {parts[0] for parts in texts if parts}
        others = set().union(*(parts[1:] for parts in texts)) - self._parts.keys() if texts else set()
        self._parts.update(self._encode_parts([" " + part for part in others], list(others)))
        starts = self._encode_parts(list(firsts), list(firsts))
        get = self._parts.__getitem__
        return [b"".join([starts[parts[0]], *map(get, parts[1:])]) if parts else b"" for parts in texts]

    def _encode_parts(self, parts: list[str], names: list[str]) -> dict[str, bytes]:
        """Packed ids of each part, under its name."""
        matches = [*map(self._split.findall, parts)]
        distinct = list(set().union(*matches))
        encoded = [m.encode() for m in distinct]
        whole = [*map(self._whole.get, encoded)]
        merged = self._merge([m for m, ids in zip(encoded, whole, strict=True) if ids is None])
        packed = {d: ids or merged[m] for d, m, ids in zip(distinct, encoded, whole, strict=True)}
        get = packed.__getitem__
        return {name: b"".join(map(get, row)) for name, row in zip(names, matches, strict=True)}

    def _merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct byte strings, merged in matrices of similar length."""
        out = {piece: self._merge_long(piece) for piece in pieces if len(piece) > _LONG}
        short = sorted((piece for piece in pieces if len(piece) <= _LONG), key=len)
        start = 0
        while start < len(short):
            # One bucket holds lengths up to a quarter above its shortest.
            widest, stop = len(short[start]) * 5 // 4, start
            while stop < len(short) and len(short[stop]) <= widest and (stop - start) * widest < _CELLS:
                stop += 1
            out.update(zip(short[start:stop], self._merge_bucket(short[start:stop]), strict=True))
            start = stop
        return out

    def _merge_bucket(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(piece) for piece in pieces])
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width - 1), _NONE, np.int32)
        both = filled[:, 1:]
        ranks[both] = self._pairs.get(ids[:, :-1][both], ids[:, 1:][both])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            merged = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = merged == _NONE
            if done.any():
                real = ids[done] >= 0
                packed, ends = ids[done][real].astype("<u4").tobytes(), (4 * real.sum(1).cumsum()).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    out[row] = packed[start:end]
                rows, ids, ranks, at, merged = rows[~done], ids[~done], ranks[~done], at[~done], merged[~done]
                if not len(rows):
                    break
            n, line = len(rows), np.arange(len(rows))
            ids[line, at] = merged
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(n, -1)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(n, -1)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._pairs.get(ids[left, at[left] - 1], merged[left])
            right = np.flatnonzero(at < ranks.shape[1])
            after = ids[right, at[right] + 1]
            right, after = right[after >= 0], after[after >= 0]
            ranks[right, at[right]] = self._pairs.get(merged[right], after)
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """One long row. Equal pairs merge in one round where no merge makes a pair of lower rank."""
        ids = self._bytes[np.frombuffer(piece, np.uint8)]
        ranks = self._pairs.get(ids[:-1], ids[1:])
        while len(ranks) and (merged := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == merged)
            # Of overlapping pairs, as in "aaaa", every other one merges.
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            new = np.full(len(at), merged, np.int32)
            after = self._pairs.get(new[at + 2 < len(ids)], ids[at[at + 2 < len(ids)] + 2])
            previous = ids[np.maximum(at - 1, 0)]
            previous[1:][np.diff(at) == 2] = merged
            before = self._pairs.get(previous[at > 0], new[at > 0])
            if min(after.min(initial=_NONE), before.min(initial=_NONE)) < merged:
                at = at[:1]
            ids[at] = merged
            ids = np.delete(ids, at + 1)
            ranks = np.delete(ranks, at)
            at = at - np.arange(len(at))
            near = np.unique(np.concatenate([at - 1, at]))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self._pairs.get(ids[near], ids[near + 1])
        return ids.astype("<u4").tobytes()

    def decode(self, packed: Iterable[bytes | None]) -> list[bytes]:
        """Bytes of each run of packed ids; empty for a null."""
        get = self.tokens.__getitem__
        return [b"".join(map(get, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed]


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def read_ranks(path: str) -> bytes:
    """A rank file (one base64 token and its rank per line), read where the job is submitted."""
    with open(path, "rb") as file:
        return file.read()


def with_token_ids(
    spark: SparkSession, df: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids"
) -> DataFrame:
    """``df`` with the packed token ids of its whole ``text`` column in ``into``.

    Nulls and empty texts get no ids. A column that is already named ``into``
    is replaced. The vocabulary is broadcast; its size does not depend on the data.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf(T.BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(shared.value).encode(texts), dtype=object)

    return df.withColumn(into, encode(F.col(text)))


def with_decoded(
    spark: SparkSession, df: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """``df`` with the bytes that the packed ids in ``ids`` stand for in ``into``; empty for a null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf(T.BinaryType())
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series(encoder(shared.value).decode(packed), dtype=object)

    return df.withColumn(into, decode(F.col(ids)))
