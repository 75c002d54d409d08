"""Removal of long repeated passages, wherever they start, by prefix-free parsing.

A rolling hash picks trigger strings: of all 24-byte strings inside a window of 100
bytes, the one with the smallest hash. Neighbouring windows with the same trigger
form a phrase, so the same passage is cut into the same phrases in every document,
and two equal windows always lie in phrases with equal triggers. The distinct
phrases are the dictionary, their occurrences the parse.

The earliest occurrence of a phrase in the corpus owns its windows and every other
occurrence is a repeat. Where different phrases share a trigger, as at the edges of a copied
passage, equal windows are found by their hashes, and the parse tells which comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize

LENGTH = 100
_TRIGGER = 24
# Longest part of a text that is hashed in one go, and the bits that hold a position in
# the two such parts that a buffer has room for. Hashing takes about 100 bytes of memory a byte.
_CHUNK, _POSITION_BITS = 1 << 18, 19
# Text whose phrases are gathered before repeats among them are dropped.
_GATHERED = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 to ``n``, modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        values = (data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))[:-1]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self._back = _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        sums = self._sums[ends] - self._sums[starts]
        mixed = sums * self._back[starts if isinstance(starts, np.ndarray) else slice(0, len(sums))]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> pd.DataFrame:
    """Phrases of the texts that lie at ``starts`` to ``ends`` in one buffer.

    ``first`` and ``last`` are the positions where its first and last window start.
    """
    if len(data) < length:
        return pd.DataFrame({name: [] for name in ("trigger", "phrase", "row", "first", "last")}, dtype=np.int64)
    hashes = _Hashes(data)
    grams = hashes.of(slice(0, len(data) - _TRIGGER + 1), slice(_TRIGGER, len(data) + 1))
    position = np.arange(len(grams), dtype=np.uint64)
    keys = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | position
    trigger = (_sliding_min(keys, length - _TRIGGER + 1) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    # Windows that lie inside one text.
    inside = np.zeros(len(data) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    windows = np.flatnonzero(inside.cumsum()[: len(trigger)] > 0)
    at = trigger[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (at[1:] != at[:-1]) | (np.diff(windows) != 1)
    heads = np.flatnonzero(new)
    first = windows[heads]
    last = windows[np.append(heads[1:], len(windows)) - 1] if len(windows) else first
    return pd.DataFrame(
        {
            "trigger": grams[at[heads]].view(np.int64),
            "phrase": hashes.of(first, last + length).view(np.int64),
            "row": np.searchsorted(starts, first, side="right") - 1,
            "first": first,
            "last": last,
        }
    )


def _merged(spans: pd.DataFrame) -> pd.DataFrame:
    """Overlapping and adjoining spans (``doc_id``, ``start``, ``end``) as one."""
    spans = spans.sort_values(["doc_id", "start"], ignore_index=True)
    reach = spans.groupby("doc_id")["end"].cummax()
    before = reach.shift(fill_value=-1).where(spans["doc_id"].eq(spans["doc_id"].shift()), -1)
    number = (spans["start"] > before).cumsum()
    return spans.groupby(number).agg(doc_id=("doc_id", "first"), start=("start", "first"), end=("end", "max"))


def _chunks(frames: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, offsets and bytes of texts, about ``_CHUNK`` bytes at a time; a longer text comes in overlapping parts."""
    ids, offsets, texts, size = [], [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            data = (text or "").encode()
            for offset in range(0, max(1, len(data) - length + 1), _CHUNK):
                part = data[offset : offset + _CHUNK + length - 1]
                if size + len(part) > 2 * _CHUNK - length:
                    yield ids, offsets, texts
                    ids, offsets, texts, size = [], [], [], 0
                ids.append(doc_id)
                offsets.append(offset)
                texts.append(part)
                size += len(part)
    if ids:
        yield ids, offsets, texts


_FOUND = "doc_id BIGINT, start BIGINT, end BIGINT, trigger BIGINT, phrase BIGINT"


def _places(frames: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[pd.DataFrame, int]]:
    """The phrases of each chunk of text with their places in the documents, and the size of the chunk."""
    for ids, offsets, texts in _chunks(frames, length):
        ends = np.cumsum([len(text) for text in texts])
        starts = ends - [len(text) for text in texts]
        found = _phrases(np.frombuffer(b"".join(texts), np.uint8), starts, ends, length)
        row = found["row"].to_numpy()
        shift = np.array(offsets)[row] - starts[row]
        found = found.assign(
            doc_id=np.array(ids, np.int64)[row], start=found["first"] + shift, end=found["last"] + shift + length
        )
        yield found[["doc_id", "start", "end", "trigger", "phrase"]], int(ends[-1])


def _parse(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The first occurrence of each phrase in about ``_GATHERED`` bytes of text, and without a trigger the spans of its repeats."""

    def first_and_repeated(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat(held, ignore_index=True).sort_values(["trigger", "phrase", "doc_id", "start"])
        again = found.duplicated(["trigger", "phrase"])
        yield found[~again]
        yield _merged(found.loc[again, ["doc_id", "start", "end"]]).assign(trigger=None, phrase=None)

    held, size = [], 0
    for found, read in _places(frames, length):
        held.append(found)
        size += read
        if size >= _GATHERED:
            yield from first_and_repeated(held)
            held, size = [], 0
    if held:
        yield from first_and_repeated(held)


def _resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among phrases sorted by trigger, phrase and place; phrases that share a trigger keep it.

    Only the last distinct phrase is remembered from one batch to the next.
    """
    held, shared = None, False  # a phrase whose successor isn't known yet, and whether one before it has its trigger
    for frame in frames:
        known = frame["trigger"].isna()
        yield frame[known]
        frame = frame[~known]
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        if not len(frame):
            continue
        again = frame.duplicated(["trigger", "phrase"])
        yield frame[again].assign(trigger=None, phrase=None)
        distinct = frame[~again]
        trigger = distinct["trigger"].astype("int64").to_numpy()
        same = np.append(trigger[1:] == trigger[:-1], False)
        with_other = same | np.append(shared, same[:-1])
        yield distinct[with_other & (np.arange(len(distinct)) < len(distinct) - 1)]
        held, shared = distinct.iloc[-1:], bool(with_other[-1])
    if held is not None and shared:
        yield held


def _cut_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the phrases listed with each text."""
    for frame in frames:
        for doc_id, text, phrases in zip(frame["doc_id"], frame["text"], frame["phrases"], strict=True):
            data = (text or "").encode()
            yield pd.DataFrame(
                {
                    "trigger": [row["trigger"] for row in phrases],
                    "doc_id": doc_id,
                    "start": [row["start"] for row in phrases],
                    "bytes": [data[row["start"] : row["end"]] for row in phrases],
                }
            )


def _order_windows(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of windows that an earlier phrase with the same trigger holds too; phrases come in order of place.

    Windows of the last trigger are remembered from one batch to the next.
    """
    last, seen = None, np.empty(0, np.uint64)
    for frame in frames:
        sizes = frame["bytes"].str.len().to_numpy()
        ends = sizes.cumsum()
        hashes = _Hashes(np.frombuffer(b"".join(frame["bytes"]), np.uint8))
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(frame)), counts)
        offset = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)
        at = (ends - sizes)[row] + offset
        windows = pd.DataFrame({"trigger": frame["trigger"].to_numpy()[row], "hash": hashes.of(at, at + length)})
        again = windows.duplicated() | ((windows["trigger"] == last) & windows["hash"].isin(seen))
        start = frame["start"].to_numpy()[row] + offset
        spans = pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[row], "start": start, "end": start + length})
        yield _merged(spans[again])
        trigger = frame["trigger"].iloc[-1]
        new = windows.loc[windows["trigger"] == trigger, "hash"].unique()
        last, seen = trigger, np.union1d(seen, new) if trigger == last else new


def repeated_spans(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges covered by ``length``-byte strings that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the
    same one. Spans may overlap. Documents without any are missing.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    keys = F.coalesce("trigger", F.xxhash64("doc_id"))
    found = (
        texts.mapInPandas(lambda frames: _parse(frames, length), _FOUND)
        .withColumn("key", keys)
        .repartition("key")
        .sortWithinPartitions("trigger", "phrase", "doc_id", "start")
        .drop("key")
        .mapInPandas(_resolve, _FOUND)
    )
    found = materialize(found, spark, "phrases")
    edges = (
        found.where("trigger IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("trigger", "start", "end")).alias("phrases"))
        .join(texts, "doc_id")
        .select("doc_id", "text", "phrases")
        .mapInPandas(_cut_out, "trigger BIGINT, doc_id BIGINT, start BIGINT, bytes BINARY")
        .repartition("trigger")
        .sortWithinPartitions("trigger", "doc_id", "start")
        .mapInPandas(lambda frames: _order_windows(frames, length), "doc_id BIGINT, start BIGINT, end BIGINT")
    )
    spans = found.where("trigger IS NULL").select("doc_id", "start", "end").union(edges)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without(data: bytes, spans) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate runs taken out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((row["start"], row["end"]) for row in (() if spans is None else spans)):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def without_repeats(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes of the text that are not removed), ``n_bytes`` and ``n_spans``.

    Removes every byte that is covered by a ``length``-byte string which also starts
    earlier in the corpus; all strings are judged on the texts as given. A null text
    is empty. ``doc_id`` should be unique: a row without one stays whole, and
    rows that share one lose what any of them would.
    """

    @F.pandas_udf("kept BINARY, n_bytes BIGINT, n_spans BIGINT")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        data = [(text or "").encode() for text in texts]
        results = [_without(text, found) for text, found in zip(data, spans, strict=True)]
        return pd.DataFrame(
            {
                "kept": [kept for kept, _ in results],
                "n_bytes": [len(text) for text in data],
                "n_spans": [runs for _, runs in results],
            }
        )

    spans = repeated_spans(spark, documents, length)
    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", remove("text", "spans").alias("left")).select("doc_id", "left.*")


def with_repeats_cut(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with the bytes that ``without_repeats`` removes cut out of ``text``.

    A character of which only some bytes are removed goes altogether. Nulls stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = (None if t is None else _without(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, spans, strict=True))
        return pd.Series(list(kept), dtype=object)

    found = repeated_spans(spark, documents, length).withColumnsRenamed({"doc_id": "__id", "spans": "__spans"})
    joined = documents.join(found, F.col("doc_id") == F.col("__id"), "left")
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut("text", "__spans"))).select(
        *documents.columns
    )
