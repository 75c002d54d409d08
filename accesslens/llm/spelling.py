"""Groups the spelling variants of a corpus: words that differ in one letter and what they likely stand for.

Each word becomes a vector of counts, one for each of a few groups of letters. The
vectors form a trie with one level for each group. One inserted letter adds one to
one count, a replaced letter moves one at most, so the words near a given one are found
by a depth-first search that may spend one surplus and one deficit on its way down; the
words at the leaves are then compared letter by letter. The top levels of the trie deal
the words out to tasks, and each word is searched for in every branch it can still
reach.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize

# ASCII letters and the accented ones of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Groups of letters, one for each level of the trie, common letters first; all others form a last group.
GROUPS = ("e", "t", "a", "o", "i", "n", "s", "h", "r", "d", "l", "u", "cm", "fwyp", "gbvk")
_ROUTED = 5
# A branch with fewer words is searched without going further down.
_LEAF = 12
# Words of one branch, and words searched in it, that one task compares.
BRANCH_WORDS = 20_000


def runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of the whole ``text``, A-Z in lower case."""
    found = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return documents.select("doc_id", found.alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def _level(word: str, group: str) -> Column:
    return F.length(word) - F.length(F.translate(word, group, ""))


def _branches(words: DataFrame) -> DataFrame:
    """Each word in its own branch (``searched`` false), and in every branch that holds words it may be near to.

    Of two words of equal length only one is searched for: that with fewer letters of the first group in which they differ.
    """
    words = words.withColumn("own", F.array(*[_level("word", group) for group in GROUPS[:_ROUTED]]))
    steps = [[0] * _ROUTED]
    for up in range(_ROUTED):
        steps += [[(level == up) - (level == down) for level in range(_ROUTED)] for down in [None, *range(up + 1, _ROUTED)]]
    moves = F.array(*[F.array(*[F.lit(step) for step in move]) for move in steps])
    held = words.select("word", "n", F.lit(False).alias("searched"), F.xxhash64("own").alias("branch"))
    reached = words.select("word", "n", F.lit(True).alias("searched"), "own", F.explode(moves).alias("move"))
    reached = reached.withColumn("branch", F.xxhash64(F.zip_with("own", "move", lambda count, step: count + step)))
    return held.unionByName(reached.drop("own", "move"))


def _dealt(branches: DataFrame, rows: int) -> DataFrame:
    """Large branches are split, so that each of their words meets each word searched in them in one ``part``."""
    held = F.count_if(~F.col("searched"))
    sizes = branches.groupBy("branch").agg(held.alias("held"), (F.count("*") - held).alias("asked"))
    sizes = sizes.where("held > 0 AND asked > 0").select(
        "branch", F.ceil(F.col("held") / rows).cast("int").alias("across"), F.ceil(F.col("asked") / rows).cast("int").alias("down")
    )
    place = F.xxhash64("word")
    column = F.when(F.col("searched"), F.sequence(F.lit(0), F.col("across") - 1)).otherwise(F.array(F.pmod(place, "across").cast("int")))
    row = F.when(F.col("searched"), F.array(F.pmod(place, "down").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("down") - 1))
    return (
        branches.join(sizes, "branch")
        .withColumn("column", F.explode(column))
        .withColumn("row", F.explode(row))
        .select("branch", "column", "row", "word", "n", "searched")
    )


def _counts(words: list[str]) -> np.ndarray:
    """The letter-group counts of each word."""
    group_of = np.full(129, len(GROUPS), np.int64)
    for level, group in enumerate(GROUPS):
        group_of[[ord(letter) for letter in group]] = level
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    width = len(GROUPS) + 1
    return np.bincount(row * width + group_of[np.minimum(letters, 128)], minlength=len(words) * width).reshape(-1, width)


def _reachable(held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Leaves of the trie, as ranges of the rows of ``held``, with the rows of ``asked`` that reach them.

    ``held`` is sorted, so a branch of the trie is a range of its rows. On the way down, one
    count may be higher than that of the searched word, and a later one lower.
    """
    none = np.zeros(len(asked), bool)
    waiting = [(0, 0, len(held), np.arange(len(asked)), none, none)]
    while waiting:
        level, start, end, rows, over, under = waiting.pop()
        if end - start <= _LEAF or level == held.shape[1]:
            yield start, end, rows
            continue
        edges = [start, *(np.flatnonzero(np.diff(held[start:end, level])) + start + 1).tolist(), end]
        for first, last in zip(edges, edges[1:], strict=False):
            apart = held[first, level] - asked[rows, level]
            fits = (apart == 0) | ((apart == 1) & ~over) | ((apart == -1) & over & ~under)
            if fits.any():
                waiting.append((level + 1, first, last, rows[fits], (over | (apart == 1))[fits], (under | (apart == -1))[fits]))


def _halves(words: list[str], longer: int = 0) -> np.ndarray:
    """Hashes of both ends of each word that a word ``longer`` letters longer has in common with it, one at least."""
    cuts = [(len(word) + longer) // 2 for word in words]
    return np.array([(hash(word[:cut]), hash(word[cut - longer :])) for word, cut in zip(words, cuts, strict=True)], np.int64).reshape(-1, 2)


def one_apart(word: str, other: str) -> bool:
    """Whether ``other``, which is as long as ``word`` or one longer, comes from it by one replaced or inserted letter."""
    at = next((n for n, (a, b) in enumerate(zip(word, other, strict=False)) if a != b), len(word))
    return word[at + (len(word) == len(other)) :] == other[at + 1 :]


def _near_in_branch(frame: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words, each once, between the words of a branch and those searched in it."""
    searched = frame["searched"].to_numpy(bool)
    held, asked = frame[~searched], frame[searched]
    counts, asked_counts = _counts(held["word"].tolist()), _counts(asked["word"].tolist())
    order = np.lexsort(counts.T[::-1])
    held, counts = held.iloc[order], counts[order]
    words, others = held["word"].tolist(), asked["word"].tolist()
    n, other_n = held["n"].tolist(), asked["n"].tolist()
    halves, same, longer = _halves(words)[:, None], _halves(others), _halves(others, 1)
    found = []
    for start, end, rows in _reachable(counts, asked_counts):
        for first in range(start, end, _LEAF):
            block = halves[first : min(end, first + _LEAF)]
            alike = (block == same[rows]).any(2) | (block == longer[rows]).any(2)
            a, b = alike.nonzero()
            a, b = a + first, rows[b]
            apart = counts[a] - asked_counts[b]
            change = apart[np.arange(len(a)), (apart != 0).argmax(1)]
            fits = (change >= 0) & (np.abs(apart).sum(1) <= 2)
            for a, b, change in zip(a[fits].tolist(), b[fits].tolist(), change[fits].tolist(), strict=True):
                word, other = others[b], words[a]
                once = len(word) <= len(other) <= len(word) + 1 and (change or word < other)
                if once and one_apart(word, other):
                    found.append((word, other_n[b], other, n[a]))
    return pd.DataFrame(found, columns=["word", "n", "near", "near_n"])


def near_words(counts: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for each pair of distinct words that differ by one letter, once.

    ``counts`` has distinct words, none null, and their number ``n``.
    """
    # Searching takes far longer than reading, so the tasks must not be merged by their size in bytes.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    branches = _branches(counts.select("word", "n").repartition(tasks, "word"))
    dealt = _dealt(branches, branch_words).repartition(tasks, "branch", "column", "row")
    return dealt.groupBy("branch", "column", "row").applyInPandas(
        _near_in_branch, "word STRING, n BIGINT, near STRING, near_n BIGINT"
    )


def _last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words that have a form.

    Each round doubles the steps taken. A chain grows in frequency at every step, so it is short.
    """
    hops, ended = materialize(forms.select("word", F.col("form").alias("root")), spark, "word-forms"), False
    while not ended:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = hops.join(further, "root", "left")
        moved = joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = materialize(moved, spark, "word-forms")
        ended = moved.where("moved").isEmpty()
        hops = moved.drop("moved")
    return hops


def variants(
    spark: SparkSession,
    occurrences: DataFrame,
    min_letters: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    branch_words: int = BRANCH_WORDS,
) -> DataFrame:
    """Every frequent word of ``occurrences`` with the commoner word that it is a variant of.

    ``occurrences`` has one row for each ``word`` as it occurs; nulls don't count.
    Words of at least ``min_letters`` letters that occur ``min_count`` times get a row:
    ``word``, ``form`` (the commonest word one letter away, the first by code points among
    equals, if it is at least ``ratio`` times as common; else null), ``root`` (the end of the
    chain of forms, the word itself without one), ``n``, ``n_near`` (words one letter away) and
    ``form_n``. ``ratio`` must be at least 2.
    """
    if ratio < 2:
        raise ValueError("with a ratio below 2, chains of forms could be long or never end")
    counts = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= min_count), spark, "frequent-words")
    pairs = near_words(counts, branch_words)
    other_way = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.array(F.struct("word", "near", "near_n"), other_way)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word",
        F.when(chosen, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.rank")).alias("form_n"),
    )
    formed = materialize(formed, spark, "formed-words")
    roots = _last_forms(spark, formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
