"""Formatting of made-up chat turns."""

from accesslens.llm.preferences import format_preferences

SCHEMA = "pair_id long, turn int, role string, text string, prompt string"


def test_shared_turns_become_the_prompt(spark):
    start = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello", "x"), (1, 2, "user", "Sum?", "x")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "Four", "x"), (2, 0, None, None, "x")], SCHEMA)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "Five", "x"), (3, 0, "assistant", "Only", "x")], SCHEMA)
    rows = {r.pair_id: r for r in format_preferences(chosen, rejected).collect()}
    row = rows[1]
    assert row.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n" and row.shared_turns == 3
    assert [row.chosen[s.start : s.end] for s in row.chosen_spans] == ["Four<|end|>"]
    assert [row.rejected[s.start : s.end] for s in row.rejected_spans] == ["Five<|end|>"]
    assert rows[2].rejected == "" and rows[2].chosen == "<|unknown|>\n<|end|>\n" and rows[3].chosen == ""
    same = format_preferences(chosen, chosen).where("pair_id = 1").first()
    assert same.chosen == same.rejected == "" and same.shared_turns == 4
    assert format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0
