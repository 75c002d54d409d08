"""Preference pairs as training text: one prompt, and a chosen and a rejected completion."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPANS = "ARRAY<STRUCT<start: INT, end: INT>>"


def _render(turns: list[dict]) -> tuple[str, list[dict]]:
    """Turns as text, and where in it the words of the assistant stand, each with its closing mark."""
    text, spans = "", []
    for turn in turns:
        text += f"<|{turn['role'] or 'unknown'}|>\n"
        start = len(text)
        text += f"{turn['text'] or ''}<|end|>"
        if turn["role"] == "assistant":
            spans.append({"start": start, "end": len(text)})
        text += "\n"
    return text, spans


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each ``pair_id``: ``prompt``, and both completions with the spans to learn from.

    Both inputs have ``pair_id``, ``turn``, ``role`` and ``text``. The turns that both
    conversations start with are rendered once, as the prompt; what follows are the
    completions, of which only the assistant's words (``chosen_spans``,
    ``rejected_spans``) count in training. Turns with equal numbers are put in order
    by role and text, turns without a number come first. A pair with only one
    conversation has an empty prompt and an empty other completion; equal
    conversations have two empty completions. A conversation becomes one value, as
    a training example must.
    """

    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.select("pair_id", F.lit(is_chosen).alias("chosen"), F.struct("turn", "role", "text").alias("at"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for pair_id, a, b in zip(frame["pair_id"], frame["a"], frame["b"], strict=True):
                same = 0
                while same < min(len(a), len(b)) and all(a[same][key] == b[same][key] for key in ("role", "text")):
                    same += 1
                rows.append((pair_id, _render(a[:same])[0], *_render(a[same:]), *_render(b[same:]), same))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["pair_id", "prompt", "chosen", "chosen_spans", "rejected", "rejected_spans", "shared_turns"]
    return (
        side(chosen, True)
        .union(side(rejected, False))
        .groupBy("pair_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("chosen"), F.col("at")))).alias("a"),
            F.sort_array(F.collect_list(F.when(~F.col("chosen"), F.col("at")))).alias("b"),
        )
        .mapInPandas(
            formatted,
            f"pair_id BIGINT, prompt STRING, chosen STRING, chosen_spans {_SPANS},"
            f" rejected STRING, rejected_spans {_SPANS}, shared_turns INT",
        )
    )
