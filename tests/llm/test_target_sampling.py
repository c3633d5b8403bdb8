import hashlib
import math
import random
import re
import zlib

from awardlens.llm import target_sampling as ts


def plain_runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, buckets, percent, least):
    """The definition, word for word."""

    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for run in plain_runs(text)[1]:
                found[zlib.crc32(run.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows, drawable = {}, []
    for i, text in docs:
        words, runs = plain_runs(text)
        weight = sum(gains[zlib.crc32(r.encode()) % buckets] for r in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(runs), weight, score, None]
        if len(words) >= least:
            drawable.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawable)[: percent * len(drawable) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def drawn(docs, target, **options):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in ts.draw_like_target(docs, target, **options).collect()}


def test_draw_matches_definition(spark, monkeypatch):
    rng = random.Random(2)
    words = ["Alpha", "beta", "été", "x1", "Ωmega", "it's", "a-b", "7", "long" * 40] + [f"w{i}" for i in range(60)]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "..!"), (903, "One"), (904, "one two"), (905, "a b c"), (906, docs[0][1])]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, id int").repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    assert drawn(df, items, percent=30) == plain_draw(docs, target, 10_000, 30, 20)
    assert drawn(df, items, buckets=50, min_words=0, percent=100) == plain_draw(docs, target, 50, 100, 0)


def test_runs_over_block_borders(monkeypatch):
    texts = ["One two three, four five six seven", None, "a", "b c", "", "é " * 50 + "end"]
    for block in (1, 7, 1 << 20):
        monkeypatch.setattr(ts, "_BLOCK", block)
        found = sorted((int(o), int(r)) for owners, runs in ts.features(texts) for o, r in zip(owners, runs))
        assert found == sorted((i, zlib.crc32(r.encode())) for i, t in enumerate(texts) for r in plain_runs(t)[1])


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert not drawn(none, none)
    text = " ".join(f"w{i}" for i in range(25))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = ts.draw_like_target(twice, none, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
