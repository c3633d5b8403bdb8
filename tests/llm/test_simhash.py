import itertools
import random
import re

import xxhash

from awardlens.llm import simhash


def plain_fingerprint(text):
    """The definition, word for word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable over links, by repeated passes over all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def test_fingerprint_matches_definition():
    texts = [None, "", " \n ", "One", "one TWO", "Été à la Mer É", "a b c a b c a b c", "x y z\x0bw v", "lorem ipsum " * 40000]
    for text in texts:
        assert simhash.simhash(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=150)
        for _ in range(6):
            changed = list(base)
            for _ in range(rng.randrange(3)):
                changed[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(changed))
    texts += [None, "", " ", "short", "short", texts[0], texts[0]]
    rows = list(enumerate(texts, start=3))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, first string, print int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_components(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in rows}


def test_many_near_fingerprints_connect_like_all_pairs():
    import numpy as np

    rng = random.Random(3)
    prints = list({rng.getrandbits(13) << 20 for _ in range(1400)})[:1200]
    groups = plain_components(dict(enumerate(prints[:300])), 2)
    for size in (300, 1200):
        own = np.array(prints[:size], np.uint64)
        least = simhash._links_within(own, 2)
        if size == 300:
            assert least.tolist() == [groups[i] for i in range(size)]
    by_pairs = np.bitwise_count(own[:, None] ^ own[None, :]) <= 2
    assert all(len(set(least[row])) == 1 for row in by_pairs)


def test_ring_keys_meet_for_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    rows = []
    for bits in (1, 2, 3):
        for _ in range(200):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), bits):
                b ^= 1 << bit
            rows.append((bits, a - (a >> 63 << 64), b - (b >> 63 << 64)))
    df = spark.createDataFrame(rows, "bits int, a long, b long")
    from pyspark.sql import functions as F

    for bits in (1, 2, 3):
        keys = [F.array(*simhash.chain_keys(F.col(c), bits)) for c in "ab"]
        assert df.where(F.col("bits") == bits).where(~F.arrays_overlap(*keys)).count() == 0


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "alone here now")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
