import hashlib
import random
from collections import Counter

import numpy as np

from awardlens.llm import repeated_spans, suffix_arrays


def test_suffix_order_matches_sorting():
    rng = random.Random(1)
    texts = [b"", b"a", b"banana", b"a" * 500, b"ab" * 300, b"mississippi" * 20, bytes(rng.choices(range(256), k=3000)), bytes(rng.choices(b"ab", k=2000))]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        order = suffix_arrays.suffix_order(data, 5000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def plain(texts, span=200):
    """Count every string of ``span`` bytes; cut out what lies in repeated ones."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - span + 1):
            if times[d[i : i + span]] > 1:
                gone[i : i + span] = True
        runs = int((gone[1:] > gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(rng):
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(n) for n in (30, 45, 60, 90, 300)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 450, "ab" * 150, "short", passages[4], passages[4]]
    for _ in range(60):
        texts.append(text(rng.randrange(40)) + rng.choice(passages) + text(rng.randrange(60)) + rng.choice(["", rng.choice(passages)]))
    texts.append(passages[4][:199] + "Q" + passages[4][199:])
    return texts


def check(spark, texts):
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, gram int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_spans.without_repeats(df).drop("kept").collect()}
    assert got == dict(enumerate(plain(texts)))


def test_matches_counting_every_string(spark):
    check(spark, made_up_texts(random.Random(7)))


def test_common_anchors_are_counted_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "MOST_CONTEXTS", 5)
    check(spark, made_up_texts(random.Random(8)))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert repeated_spans.without_repeats(spark.createDataFrame([], schema)).count() == 0
    once = "".join(random.Random(2).choices("abcdefgh", k=300))
    rows = [(1, once), (1, once), (None, once[:250] + "!"), (None, "other")]
    got = sorted((r.n_bytes, r.n_removed) for r in repeated_spans.without_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(5, 0), (251, 250), (300, 300), (300, 300)]
