"""Fingerprints against a plain computation, groups against all pairs."""

import random

import pytest
import xxhash

from accesslens.llm import simhash
from accesslens.llm.components import connected


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    root = {key: key for key in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = list(prints)
    for n, a in enumerate(keys):
        for b in keys[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {key: find(key) for key in prints}


@pytest.mark.parametrize("cell_rows", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, cell_rows):
    rng, prints = random.Random(4), set()
    for _ in range(20):
        bits = rng.getrandbits(64)
        for _ in range(25):
            for _ in range(rng.randint(0, 3)):
                bits ^= 1 << rng.randrange(64)
            prints.add(bits - 2**64 if bits >= 2**63 else bits)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in connected(spark, simhash.close_fingerprints(df, 4, cell_rows)).collect()}
    assert {p: roots.get(p, p) for p in prints} == plain_groups({p: p % 2**64 for p in prints})


def test_documents_with_copies_and_odd_rows(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["One", "two", "THREE", "four", "É"], k=200)) for _ in range(5)]
    texts = [*base, *(b + " end" for b in base), base[0], None, "", " \n", "two words"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)
    assert simhash.near_duplicates(spark, df.limit(0)).count() == 0
