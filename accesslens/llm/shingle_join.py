"""Groups of documents whose sets of word shingles overlap almost entirely, found exactly.

Sets that are candidates for each other meet in cells. The hashes of a set are cut into
more segments than two similar sets have different members, so at least one segment is
equal in both and serves as the key of a cell. Within a cell the sets form a signature
tree: a leaf holds a bitmap of the hashes of one set, a node above the combined bitmap
and the range of sizes of its branch. Two branches are compared only if their bitmaps and
sizes allow enough common shingles for some pair of their sets, down to pairs of sets,
which are then counted exactly.

A near copy shares most of its cells with the others of its group. So the sets first meet
in the cells of two segments, which connect most groups, and after that only in those
cells in which more than one group is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.components import connected
from accesslens.session import materialize

# Shingles of one cell that one task compares; a fuller cell is compared in parts.
CELL_SHINGLES = 1 << 20
_FIRST_SEGMENTS = 2
# How many times the sizes in a band grow by as much as two similar sets may differ in size.
_BAND_STEPS = 2
_FAN_OUT = 8
_LARGEST_SET = 1 << 40


def shingles(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles of a text; of all its words, if it has fewer.

    A-Z are lower-cased and words end at ASCII white space. A text without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = (np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1).cumsum() - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, ends, strict=False)), np.uint64, len(ends)))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _most_apart(size: int, other: int, percent: int) -> int:
    """By how many members two similar sets of these sizes differ at most."""
    return (size + other) * (100 - percent) // (100 + percent)


@cache
def _bands(percent: int) -> tuple[np.ndarray, list[int]]:
    """Where each band of sizes starts, and into how many segments the hashes of its sets are cut.

    The larger of two similar sets lies in the same band as the smaller or in the next one. Wide bands
    leave fewer sets near enough to the band below to need keys for it too.
    """
    starts = [1, 2]
    while starts[-1] < _LARGEST_SET:
        end = starts[-1]
        for _ in range(_BAND_STEPS):
            end = max(end + 1, (end - 1) * 100 // percent + 1)
        starts.append(end)
    apart = [_most_apart(end - 1, (end - 1) * 100 // percent, percent) for end in starts[1:]]
    return np.array(starts), [most + 3 + most // 10 for most in apart]


@cache
def _bounds(segments: int) -> np.ndarray:
    return np.array([-(-(n << 64) // segments) for n in range(1, segments)], np.uint64)


def cells(members: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the cells of a set: those of a few segments, and all others.

    Two different sets with at least ``percent`` of their union in common share a key. A set that differs from
    similar ones in at most n members has at most n segments that they lack. So its first n + 1 segments
    are enough, as the first that two sets have in common is among these in both. Empty segments are equal in
    many sets; they are left out if enough others remain.
    """
    few, others = [], []
    starts, segments_of = _bands(percent)
    size = len(members)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(members), dtype=np.uint64)])
    for band in (own - 1, own):
        # The size of the largest similar set that has a key of this band.
        other = size * 100 // percent if band == own else int(starts[own]) - 1
        apart = _most_apart(size, other, percent)
        if band < 0 or not apart or other * 100 // percent < size:
            continue
        segments = segments_of[band]
        edges = np.concatenate([[0], np.searchsorted(members, _bounds(segments)), [size]])
        number = np.arange(segments, dtype=np.uint64) + np.uint64(band << 44)
        keys = _mixed((sums[edges[1:]] - sums[edges[:-1]]) ^ _mixed(number + np.uint64(1)))
        filled = np.flatnonzero(np.diff(edges))
        used = filled[: apart + 1] if len(filled) > apart else np.arange(segments)
        few.append(keys[used[used < _FIRST_SEGMENTS]])
        others.append(keys[used[used >= _FIRST_SEGMENTS]])
    return tuple(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64) for keys in (few, others))


class SignatureTree:
    """A tree over sets, sorted so that similar ones lie side by side, with the signatures of each level."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(members) for members in sets])
        bits = max(256, 1 << int(4 * sizes.max() - 1).bit_length())
        row, members = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        place = (_mixed(members) & np.uint64(bits - 1)).astype(np.int64)
        bitmap = np.zeros((len(sets), bits // 64), np.uint64)
        np.bitwise_or.at(bitmap, (row, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
        # Hashes that fall on a bit already set; they could be common members that the bitmaps don't show.
        hidden = sizes - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        self.levels = [(bitmap, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmap, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(bitmap), _FAN_OUT)
            combined = np.bitwise_or.reduceat(bitmap, at)
            self.levels.append((combined, np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set below node ``a`` and some set below ``b`` may have ``percent`` of their union in common."""
        bitmap, least, most, hidden = self.levels[level]
        common = np.bitwise_count(bitmap[a] & bitmap[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        common = np.minimum(common, np.minimum(most[a], most[b]))
        return common * (100 + percent) >= percent * (least[a] + least[b])

    def pairs(self, percent: int, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may be similar, in blocks; branches that lie in one ``group`` already are passed over."""
        groups = [(group, group)]
        for bitmap, *_ in self.levels[:-1]:
            at = np.arange(0, len(bitmap), _FAN_OUT)
            groups.append((np.minimum.reduceat(groups[-1][0], at), np.maximum.reduceat(groups[-1][1], at)))
        top = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, top, top)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield a, b
                continue
            below = level - 1
            child = np.arange(_FAN_OUT)
            left = (a[:, None, None] * _FAN_OUT + child[:, None] + 0 * child).ravel()
            right = (b[:, None, None] * _FAN_OUT + 0 * child[:, None] + child).ravel()
            real = (np.maximum(left, right) < len(self.levels[below][0])) & ((left < right) | ((left == right) & (below > 0)))
            left, right = left[real], right[real]
            low, high = groups[below]
            open_ = np.minimum(low[left], low[right]) != np.maximum(high[left], high[right])
            left, right = left[open_], right[open_]
            keep = (left == right) | self.possible(below, left, right, percent)
            left, right = left[keep], right[keep]
            waiting += [(below, left[n : n + 1024], right[n : n + 1024]) for n in range(0, len(left), 1024)]


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, given as positions, that connect all that a chain of similar sets connects."""
    order = sorted(range(len(sets)), key=lambda n: sets[n][:4].tolist())
    sets = [sets[n] for n in order]
    group, links = np.arange(len(sets)), []

    def compare(a: int, b: int) -> None:
        if group[a] == group[b]:
            return
        small, large = sorted((sets[a], sets[b]), key=len)
        common = 0
        if len(small) * 100 >= percent * len(large):
            at = np.searchsorted(large, small)
            common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        if common * 100 >= percent * (len(small) + len(large) - common):
            links.append((order[a], order[b]))
            group[group == group[b]] = group[a]

    for n in range(len(sets) - 1):
        compare(n, n + 1)
    if (group != group[0]).any():
        for a, b in SignatureTree(sets).pairs(percent, group.copy()):
            for left, right in zip(a.tolist(), b.tolist(), strict=True):
                compare(left, right)
    return links


def _links_in_cells(frames: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Links between the documents of each cell and part; rows come sorted by both."""
    cell, nodes, sets, links = None, [], [], []

    def finish() -> None:
        links.extend((nodes[a], nodes[b]) for a, b in (similar_sets(sets, percent) if len(sets) > 1 else ()))
        nodes.clear()
        sets.clear()

    for frame in frames:
        for key, part, node, text in zip(frame["key"], frame["part"], frame["node"], frame["text"], strict=True):
            if (key, part) != cell:
                finish()
                cell = (key, part)
            members = shingles(text, words)
            if len(members):
                nodes.append(node)
                sets.append(members)
        yield pd.DataFrame(links, columns=["node", "other"])
        links.clear()
    finish()
    yield pd.DataFrame(links, columns=["node", "other"])


def _linked(documents: DataFrame, entries: DataFrame, words: int, percent: int, cell_shingles: int) -> DataFrame:
    """Links between similar documents of the same cell; ``entries`` has ``key``, ``node`` and ``size``.

    A cell with too many shingles for one task is dealt out so that any two of its documents meet in some part.
    """
    spark = documents.sparkSession
    whole = [F.count("*").alias("rows"), F.sum("size").alias("shingles"), F.min("node").alias("least"), F.max("node").alias("most")]
    filled = entries.groupBy("key").agg(*whole, F.bit_xor(F.xxhash64("node")).alias("mark")).where("rows > 1")
    # Near copies share many cells; of those with the same documents one is enough.
    filled = filled.groupBy("rows", "shingles", "least", "most", "mark").agg(F.min("key").alias("key"))
    parts = filled.select("key", F.ceil(F.col("shingles") / cell_shingles).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = entries.join(parts, "key").select("key", "node", own.alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("o"))
    part = F.least("own", "o").cast("bigint") * (1 << 31) + F.greatest("own", "o")
    placed = materialize(dealt.select("key", "node", part.alias("part")), spark, "shared-cells")
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    # Comparing takes far longer than reading, so the tasks must not be merged by their size in bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.join(placed, "node")
        .repartition(tasks, "key", "part")
        .sortWithinPartitions("key", "part")
        .mapInPandas(lambda frames: _links_in_cells(frames, words, percent), "node BIGINT, other BIGINT")
        .distinct()
    )


def _by_family(spark: SparkSession, entries: DataFrame, cell_shingles: int) -> DataFrame:
    """``entries`` with one cell for all documents that common cells connect, where one task can compare them all.

    A long document lies in many cells, but in one family only, so its text travels once. Families
    that are too large keep their cells.
    """
    first = entries.groupBy("key").agg(F.min("node").alias("other"))
    links = entries.join(first, "key").select("node", "other").distinct()
    family = connected(spark, links)
    placed = entries.join(family, "node", "left").withColumn("family", F.coalesce("root", "node")).drop("root")
    sizes = placed.select("family", "node", "size").distinct().groupBy("family").agg(F.sum("size").alias("whole"))
    key = F.when(F.col("whole") <= cell_shingles, F.xxhash64("family")).otherwise(F.col("key"))
    return placed.join(sizes, "family").select(key.alias("key"), "node", "size").distinct()


def similar_documents(
    spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80, cell_shingles: int = CELL_SHINGLES
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Two documents are linked if their sets of distinct ``words``-word shingles have at
    least ``percent`` of the union in common. ``component_id`` is the smallest ``doc_id`` that
    links reach, itself included. Documents without words are linked with nothing. Rows that
    repeat a ``doc_id`` each get a row and count as linked. A row without ``doc_id`` is
    grouped with equal sets only and never names a component.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be at least 50 and below 100")

    @F.pandas_udf("size BIGINT, digest BINARY, few ARRAY<BIGINT>, others ARRAY<BIGINT>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            members = shingles(text, words)
            few, others = cells(members, percent)
            rows.append((len(members), xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None, few, others))
        return pd.DataFrame(rows, columns=["size", "digest", "few", "others"])

    prints = documents.select("doc_id", compute("text").alias("print")).select("doc_id", "print.*")
    prints = materialize(prints, spark, "shingle-prints")
    distinct = prints.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    distinct = materialize(distinct, spark, "distinct-sets")
    nodes = distinct.where("node IS NOT NULL").select("node").distinct()
    # One row for each distinct set, so that exact copies are compared once.
    sets = prints.join(nodes, F.col("doc_id") == F.col("node"))

    links = _linked(documents, sets.select("node", "size", F.explode("few").alias("key")), words, percent, cell_shingles)
    groups = materialize(connected(spark, links), spark, "first-groups")

    named = nodes.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    named = prints.join(materialize(named, spark, "named-groups"), F.col("doc_id") == F.col("node"))
    entries = named.select("node", "root", F.explode("others").alias("key"))
    # Each key moves once, to where all documents of its cell are seen together.
    cell = Window.partitionBy("key")
    open_ = entries.withColumns({"least": F.min("root").over(cell), "most": F.max("root").over(cell)}).where("least <> most")
    entries = open_.select("key", "node").join(sets.select("node", "size").distinct(), "node")
    entries = _by_family(spark, materialize(entries, spark, "open-entries"), cell_shingles)
    links = _linked(documents, materialize(entries, spark, "family-entries"), words, percent, cell_shingles)
    groups = connected(spark, links.union(groups.select("node", "root")))

    component = distinct.join(groups, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    return prints.join(component, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
