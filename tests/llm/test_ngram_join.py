import itertools
import random
import re

from awardlens.llm import ngram_join
from awardlens.llm.storage import stored


def plain_set(text, size):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def plain_components(rows, size, percent):
    """The definition, over all pairs."""
    sets = {i: plain_set(t, size) for i, t in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def found(df, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_texts(df, **options).collect()}


def made_up_texts(rng):
    """Families of near copies, texts that share one long passage, and odd ones."""
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = []
    for size in (8, 20, 60, 150):
        for _ in range(6):
            base = rng.choices(words, k=size)
            for _ in range(8):
                changed = list(base)
                for _ in range(rng.randrange(5)):
                    changed[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(changed))
    texts += [" ".join(passage + rng.choices(words, k=rng.randrange(1, 30))) for _ in range(60)]
    return texts + [None, None, "", " \n", "one", "One", "one two", "one two three four", "ONE two\tthree\x0bfour", "Ä b c", "ä b c", texts[0], texts[0]]


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    texts = made_up_texts(rng)
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    df = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], "doc_id long, text string, n int, group int, component string").repartition(5)
    want = plain_components(rows, 4, 85)
    assert found(df) == want
    assert found(df, table_bits=14, rounds=0) == want


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "q r s t"), (None, None), (4, "A b c d e")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_join.similar_texts(df).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (0, 2, 1), (0, 1, None), (0, 0, None), (4, 2, 1)], key=str)
    assert not ngram_join.similar_texts(df.limit(0)).collect()


def test_long_text_is_hashed_in_blocks_like_a_short_one(monkeypatch):
    text = " ".join(f"Word{i % 977}" for i in range(5000)) + "  end"
    whole = ngram_join.shingle_set(text, 4)
    assert len(whole) == len(plain_set(text, 4))
    monkeypatch.setattr(ngram_join, "_BLOCK", 50)
    assert (ngram_join.shingle_set(text, 4) == whole).all()


def test_whole_texts_are_read_where_they_lie(spark, monkeypatch):
    moved = []

    def noted(df, name):
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        moved.extend(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan))
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", noted)
    texts = made_up_texts(random.Random(3))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        assert ngram_join.similar_texts(df).count() == len(texts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert moved and not [columns for columns in moved if "text#" in columns]


def test_sketches_never_show_sets_further_apart_than_they_are():
    rng = random.Random(5)
    for size in (1, 3, 32, 33, 64, 500, 5000):
        words = [f"w{rng.randrange(10**9)}" for _ in range(size)]
        other = [w if rng.random() < 0.98 else "other" for w in words] + ["end"] * rng.randrange(3)
        a, b = (ngram_join.shingle_set(" ".join(t), 1) for t in (words, other))
        assert ngram_join.sketch_distance(ngram_join._sketch(a), ngram_join._sketch(b)) <= len(set(a.tolist()) ^ set(b.tolist()))
    unlike = [ngram_join._sketch(ngram_join.shingle_set(" ".join(f"{name}{i}" for i in range(500)), 1)) for name in "ab"]
    assert ngram_join.sketch_distance(*unlike) > 15 * 1000 // 185


def test_a_large_group_of_near_copies_is_not_compared_in_all_pairs(spark, monkeypatch):
    met = []
    promising = ngram_join._Texts._promising

    def noted(texts, pairs):
        met.append(pairs.count())
        return promising(texts, pairs)

    monkeypatch.setattr(ngram_join._Texts, "_promising", noted)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for i in range(200):
        at = {(7 * i) % 150: f"x{i}", (31 * i + 60) % 150: f"y{i}"}
        copies.append(" ".join(at.get(k, word) for k, word in enumerate(base)))
    df = spark.createDataFrame(list(enumerate([*copies, " ".join(base)])), "doc_id long, text string")
    assert {component for _, component in found(df).values()} == {0}
    assert sum(met) <= 5 * len(copies)
