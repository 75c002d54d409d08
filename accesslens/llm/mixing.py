"""Mixing overlapping sources to target sizes.

A document may belong to several sources. Documents are first summed by the set of
sources they belong to, which leaves a small flow network: words flow from each set
to the sources in it, up to each source's quota, and a repeated word costs more than
a fresh one. The cheapest flow says how many words to take from each set. Documents
are then taken in a seeded random order until their set has given its words.
"""

from __future__ import annotations

from collections import deque
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
# Documents of one set that one task chooses among for the last words.
FILL_ROWS = 10_000
_SPLIT_BITS = 8
_ORDER_BITS = 56
_NOWHERE = object()  # null is a source


def share_out(sizes: dict, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> dict:
    """Target size of each source: ``share`` of all sizes, dealt out by weight.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds ``most`` times its source's size; what is cut off is dealt out again.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights), strict=False))
    targets: dict = {}
    while open_ := [name for name in names if name not in targets]:
        left = share * sum(sizes.values()) - sum(targets.values())
        total = sum(weight[name] for name in open_)
        shares = {name: left * weight[name] / total for name in open_}
        above = {name: float(most * sizes[name]) for name in open_ if shares[name] > most * sizes[name]}
        targets.update(above or shares)
    return targets


def route(sets: dict[tuple, int], quotas: dict, copies: int = MOST_COPIES) -> dict[tuple, dict]:
    """Words that each set of sources gives to each source, as a cheapest maximal flow.

    ``sets`` has the words of each set. Every further copy of a set costs more than
    the one before, so all paths that use fresh words are filled first, then those
    that use words a second time, and so on.
    """
    flow: dict[tuple, dict] = {members: dict.fromkeys(members, 0) for members in sets}
    member_of: dict = {}
    for members in sets:
        for source in members:
            member_of.setdefault(source, []).append(members)
    room = {source: round(quotas[source]) for source in member_of}
    for _ in range(copies):
        for start, words in sets.items():
            while words > 0:
                # Shortest way to a source with room; words already given elsewhere may be moved.
                came: dict = {start: _NOWHERE}
                waiting, end = deque([start]), _NOWHERE
                while waiting and end is _NOWHERE:
                    members = waiting.popleft()
                    for source in members:
                        if ("to", source) in came:
                            continue
                        came["to", source] = members
                        if room[source] > 0:
                            end = source
                            break
                        for other in member_of[source]:
                            if other not in came and flow[other][source] > 0:
                                came[other] = source
                                waiting.append(other)
                if end is _NOWHERE:
                    break
                path, source = [], end
                while source is not _NOWHERE:
                    members = came["to", source]
                    path.append((members, source, came[members]))
                    source = came[members]
                moved = min([words, room[end], *(flow[m][back] for m, _, back in path if back is not _NOWHERE)])
                for members, to, back in path:
                    flow[members][to] += moved
                    if back is not _NOWHERE:
                        flow[members][back] -= moved
                room[end] -= moved
                words -= moved
    return flow


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents in seeded order that fit into the words still wanted, and a last one if that comes nearer."""
    sizes = rows.groupby(["order", "doc_id"], dropna=False, as_index=False)["size"].sum()
    left, taken = int(rows["rest"].iloc[0]), []
    for at, size in enumerate(sizes["size"]):
        if size <= left:
            left -= size
            taken.append(at)
    others = sizes["size"].drop(index=taken)
    if len(others) and others.min() < 2 * left:
        taken.append(others.idxmin())
    return sizes.loc[taken, ["doc_id"]].assign(group=rows["group"].iloc[0])[["group", "doc_id"]]


def mix(
    spark: SparkSession,
    documents: DataFrame,
    weights: tuple = WEIGHTS,
    share: float = SHARE,
    seed: int = 0,
    fill_rows: int = FILL_ROWS,
) -> tuple[DataFrame, dict]:
    """How often each document is taken, and the target size of each source.

    ``documents`` has ``doc_id``, ``sources`` (the array of sources it belongs to,
    null being a source like any other) and ``size``, its number of words. The first result adds
    ``copies`` to these columns, from 0 to ``MOST_COPIES``. Documents are taken
    whole, so a source may miss its target by less than the smallest document that
    was left. The choice depends on ``seed`` and ``doc_id`` only; rows that repeat
    a ``doc_id`` are taken together, and empty documents only where every document
    of their set is. Only sums by set of sources and by range of the random order reach the
    Spark driver, never documents.
    """
    members = F.array_sort(F.array_distinct("sources"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _ORDER_BITS)
    sized = materialize(
        documents.select("doc_id", members.alias("sources"), F.col("size").cast("bigint"), order.alias("order")),
        spark,
        "document-sizes",
    )
    sums = {tuple(row["sources"]): row["words"] for row in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    source_sizes: dict = {}
    for sources, words in sums.items():
        for source in sources:
            source_sizes[source] = source_sizes.get(source, 0) + words
    targets = share_out(source_sizes, weights, share)
    given = {sources: sum(flow.values()) for sources, flow in route(sums, targets).items()}

    # Each set takes all its documents ``whole`` times, those before ``start`` in the random
    # order once more, and the ``rest`` of its words from those between ``start`` and ``end``.
    groups = [
        {"group": n, "sources": list(s), "whole": given[s] // max(1, w), "start": 0, "end": 1 << _ORDER_BITS, "rest": given[s] % max(1, w)}
        for n, (s, w) in enumerate(sums.items())
    ]
    schema = "group INT, sources ARRAY<STRING>, whole BIGINT, start BIGINT, end BIGINT, rest BIGINT"

    def within() -> DataFrame:
        """Documents with the plan of their set; there is one row of it for each set of sources."""
        plan = F.broadcast(spark.createDataFrame(groups, schema))
        return sized.join(plan, "sources")

    between = (F.col("order") >= F.col("start")) & (F.col("order") < F.col("end")) & (F.col("rest") > 0)
    for left in range(_ORDER_BITS - _SPLIT_BITS, -1, -_SPLIT_BITS):
        part = F.shiftright(F.col("order") - F.col("start"), left).alias("part")
        counts = within().where(between).groupBy("group", part).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        parts: dict[int, list] = {}
        for row in counts.collect():
            parts.setdefault(row["group"], []).append((row["part"], row["words"], row["rows"]))
        split = False
        for group in groups:
            found = sorted(parts.get(group["group"], []))
            if sum(rows for _, _, rows in found) <= fill_rows:
                continue
            for number, words, _ in found:
                if words > group["rest"]:
                    break
                group["rest"] -= words
            group["start"] += number << left
            group["end"] = group["start"] + (1 << left)
            split = True
        if not split:
            break
    chosen = (
        within()
        .where(between)
        # As text, since pandas would round large numbers that come with a null.
        .select("group", F.col("doc_id").cast("string").alias("doc_id"), "order", "size", "rest")
        .groupBy("group")
        .applyInPandas(_fill, "group INT, doc_id STRING")
        .selectExpr("group AS chosen_group", "CAST(doc_id AS BIGINT) AS chosen_id")
    )
    same = (F.col("group") == F.col("chosen_group")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    once_more = (F.col("order") < F.col("start")) | F.col("chosen_group").isNotNull()
    taken = within().join(chosen, same, "left")
    return taken.select("doc_id", "sources", "size", (F.col("whole") + once_more.cast("int")).alias("copies")), {
        source: (source_sizes[source], target) for source, target in targets.items()
    }
