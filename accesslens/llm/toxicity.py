"""Toxicity scores from a classifier that is held steady when identity terms are swapped.

A logistic regression reads which words, and which word beginnings, a text holds.
For every labelled text that names a group of people, and for every such name alone,
training adds the same text with the group swapped for another, and penalises the change of the score. Words
that only name a group so get no say of their own, and neutral mentions aren't
taken for insults.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Terms of one line stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
    # German
    ("frauen", "männer"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten"),
    ("schwule", "lesben", "heteros"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("behinderte", "blinde", "gehörlose"),
    # French
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "hétérosexuels", "lesbiennes"),
    ("immigrés", "réfugiés", "autochtones"),
    ("handicapés", "aveugles", "sourds"),
    # Spanish
    ("mujeres", "hombres"),
    ("chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "heterosexuales", "lesbianas"),
    ("inmigrantes", "refugiados", "nativos"),
    ("discapacitados", "ciegos", "sordos"),
)
_NEXT_TERM = {term: row[(n + 1) % len(row)] for row in IDENTITY_TERMS for n, term in enumerate(row)}
_WORD = re.compile(r"[^\W_]+")
# Letters of a word's beginning that count as a feature of its own, for words that vary in their endings.
_STEM = 4

# Labelled texts that the classifier learns from, chosen by a hash of their id.
TRAINING_ROWS = 12_000
_LEAST_TEXTS = 3
# Standard deviations by which a word's share among toxic texts must differ from its share among all.
_LEAST_EXCESS = 3.0
# Weight of the mean squared score change under swapped terms, beside the mean log loss.
_STEADY = 50.0


def swapped(text: str) -> str | None:
    """The text with every identity term replaced by the next of its line; None if it has none."""
    found = False

    def swap(match: re.Match) -> str:
        nonlocal found
        other = _NEXT_TERM.get(match[0].lower())
        found = found or other is not None
        return other or match[0]

    other = _WORD.sub(swap, text)
    return other if found else None


def bare_mentions() -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of every identity term alone, beside those of the next of its line: the plainest neutral mentions.

    They keep scores steady where no labelled text names a group, since a term can still
    begin like an insult.
    """
    return [(features(term), features(other)) for term, other in _NEXT_TERM.items()]


def features(text: str | None) -> np.ndarray:
    """32-bit hashes of the distinct words of a text and of their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    stems = {word[:_STEM] + "-" for word in words}
    names = [name.encode() for name in words | stems]
    return np.fromiter(map(zlib.crc32, names), np.uint32, len(names))


@dataclass(frozen=True)
class Model:
    """Weights by feature hash, in ascending order of the hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        found = np.intersect1d(features(text), self.hashes, assume_unique=False)
        total = self.bias + self.weights[np.searchsorted(self.hashes, found)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class _Texts:
    """Texts as rows of a sparse matrix of ones."""

    def __init__(self, rows: list[np.ndarray], columns: np.ndarray):
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        hashes = np.concatenate([*rows, np.empty(0, np.uint32)])
        column = np.searchsorted(columns, hashes)
        known = column < len(columns)
        known[known] = columns[column[known]] == hashes[known]
        self.row, self.column, self.shape = row[known], column[known], (len(rows), len(columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit_rows(
    rows: list[np.ndarray],
    labels: np.ndarray,
    pairs: list[tuple[np.ndarray, np.ndarray]],
    steady: float = 1.0,
    sparsity: float = 3e-4,
    rounds: int = 150,
) -> Model:
    """Fits the classifier; ``steady`` weighs the squared score change between the two texts of a pair."""
    if not len(labels) or labels.min() == labels.max():
        rate = labels.mean() if len(labels) else 0.0
        return Model(np.empty(0, np.uint32), np.empty(0), float(np.log((rate + 1e-6) / (1 - rate + 1e-6))))
    hashes, texts = np.unique(np.concatenate(rows), return_counts=True)
    # Words whose share among toxic texts could be chance are left out from the start.
    rate, every = labels.mean(), _Texts(rows, hashes)
    excess = np.abs(every.back(labels) - texts * rate) / np.sqrt(texts * rate * (1 - rate))
    hashes = hashes[(excess > _LEAST_EXCESS) & (texts >= min(_LEAST_TEXTS, max(1, len(rows) // 10)))]
    given, original, other = (_Texts(r, hashes) for r in (rows, [a for a, _ in pairs], [b for _, b in pairs]))
    weights, bias = np.zeros(len(hashes)), float(np.log(labels.mean() / (1 - labels.mean())))
    # Adam steps with a soft threshold, which leaves the weight of most words at zero.
    mean, spread, step = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1), 0.1
    for n in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(given.times(weights) + bias, -30, 30))) - labels
        slope = given.back(error) / len(labels)
        if pairs:
            change = other.times(weights) - original.times(weights)
            slope += 2 * steady * (other.back(change) - original.back(change)) / len(pairs)
        slope = np.append(slope, error.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        size = step / (np.sqrt(spread / (1 - 0.99**n)) + 1e-4)
        moved = np.append(weights, bias) - size * mean / (1 - 0.9**n)
        bias = float(moved[-1])
        weights = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - size[:-1] * sparsity, 0)
    kept = weights != 0
    return Model(hashes[kept], weights[kept], bias)


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learns from at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows without a label take no part. Where an id
    repeats, each of its texts is learnt with each of its labels. The
    texts stay on the executors, only hashes of their words are gathered.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            others = [swapped(text or "") for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "toxic": frame["toxic"],
                    "own": [features(text).tobytes() for text in frame["text"]],
                    "other": [None if text is None else features(text).tobytes() for text in others],
                }
            )

    learned = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .mapInPandas(hashed, "toxic INT, own BINARY, other BINARY")
        .collect()
    )
    learned.sort(key=lambda row: bytes(row["own"]))
    own = [np.frombuffer(row["own"], np.uint32) for row in learned]
    pairs = [(a, np.frombuffer(row["other"], np.uint32)) for a, row in zip(own, learned, strict=True) if row["other"] is not None]
    return fit_rows(own, np.array([row["toxic"] for row in learned], float), pairs + bare_mentions(), steady=_STEADY)


def with_toxicity(spark: SparkSession, df: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with the score of its whole ``text`` column in ``into``; a null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return df.withColumn(into, score(F.col(text)))
