"""Removed passages against a search through all 100-byte strings."""

import random

from accesslens.llm import repeats


def plain(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        runs = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), runs)
    return out


def test_against_brute_force(spark, monkeypatch):
    """Texts of shuffled passages, whole and cut, made up for this test."""
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(60, 400))) for _ in range(10)]
    rows = []
    for doc_id in range(150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            whole, other = rng.choice(passages), rng.choice(passages)
            parts.append(rng.choice([whole, other[rng.randint(0, 50) : rng.randint(60, 400)], "".join(rng.choices("abcd ", k=40))]))
        rows.append((doc_id * 3, "".join(parts)))
    rows += [(1, None), (2, ""), (4, "a" * 500), (5, "ab" * 400), (7, "a" * 130), (8, "x" * 99), (10, "x" * 100), (11, "x" * 101)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain(rows)
    for chunk in (1 << 21, 1 << 9):
        monkeypatch.setattr(repeats, "_CHUNK", chunk)
        found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_spans) for r in repeats.without_repeats(spark, df).collect()}
        assert found == expected


def test_cut_texts_keep_columns_and_whole_characters(spark):
    text = "é".join(str(n % 10) for n in range(20)) + "ü".join(str(n * n % 7) for n in range(30))
    shifted = text[2:]  # starts inside the passage, so every byte of it stands earlier
    df = spark.createDataFrame([(1, text, "a"), (2, shifted + "é", "b"), (3, None, "c")], "doc_id long, text string, spans string")
    rows = sorted(repeats.with_repeats_cut(spark, df).collect())
    assert [tuple(r) for r in rows] == [(1, text, "a"), (2, "é", "b"), (3, None, "c")]
    assert repeats.with_repeats_cut(spark, df.limit(0)).count() == 0


def test_large_ids_stay_whole_beside_a_null_id(spark):
    text = "".join(str(n * n) for n in range(60))
    big = 2**60 + 1
    df = spark.createDataFrame([(None, text), (big, text), (big + 1, text), (None, None)], "doc_id long, text string").coalesce(1)
    found = sorted(((r.doc_id, len(r.kept)) for r in repeats.without_repeats(spark, df).collect()), key=str)
    assert found == sorted([(big, len(text)), (big + 1, 0), (None, len(text)), (None, 0)], key=str)
