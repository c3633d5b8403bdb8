import random
import re

from awardlens.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window=10):
    """Places of words inside any occurrence of any window, and the items whose windows occur."""
    words, hit, named = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                named.add("" if item is None else str(item))
    return len(words), len(hit), sorted(named)


def test_matches_every_window(spark):
    rng = random.Random(4)
    some = ["a", "b", "É", "é", "x1", "don't", "Z"]
    items = [(i, " ".join(rng.choices(some, k=rng.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(40)]
    items += [(2, "one two Three"), (100, None), (None, "q w e r t y u i o p a s"), (101, "same " * 30)]
    long = [t for _, t in items if len(words_of(t)) >= 10]
    texts = [None, "", "...", "same " * 9, "same " * 10, "q w e r t y u i o p", "ONE, two; three!", "nothing here"]
    for _ in range(60):
        own = rng.choice(long).split()
        start = rng.randrange(len(own))
        texts.append(" ".join(rng.choices(some, k=rng.randrange(8)) + own[start : start + rng.randrange(6, 16)] + rng.choices(some, k=5)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, item string, gram int")
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_odd_rows(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    text = "one two three four five six seven eight nine ten eleven"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "clean")], docs)
    item = spark.createDataFrame([(5, text), (5, text)], items)
    got = sorted((r.doc_id or 0, r.n_hit, r["items"]) for r in decontamination.contamination(rows, item).collect())
    assert got == [(0, 11, ["5"]), (0, 11, ["5"]), (1, 11, ["5"]), (1, 11, ["5"])]
    none = decontamination.contamination(rows, spark.createDataFrame([], items)).collect()
    assert len(none) == 4 and not any(r.contaminated for r in none)
    assert decontamination.contamination(spark.createDataFrame([], docs), item).count() == 0
