import random
import re
from collections import Counter

from awardlens.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), lines, len(inside)


def test_counts_match_definitions():
    rng = random.Random(3)
    parts = ["a", "b", "é", "#x", "<b>", " ", " ", " ", "\n", "\n", "\t", "\x0b", "\u2003", "\x1c", "\x85", "long word here", "one two three four five six\n"]
    for text in [None, "", " \n\n", "same line\n" * 40] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]:
        assert quality_rules.text_counts(text) == plain_counts(text)


def corpus(rng):
    """Made-up prose, and in places lines of symbols."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(500)]
    good = [" ".join(rng.choices(words, k=rng.randrange(30, 400))) for _ in range(300)]
    bad = [" | ".join(w + "***" for w in rng.choices(words, k=80)) for _ in range(30)]
    return good, bad


def test_outliers_go_and_normal_documents_stay(spark):
    good, bad = corpus(random.Random(5))
    rows = [(i, t, "en", "a" if i % 3 else f"rare{i}", 1.0) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double")
    kept = quality_rules.keep_good(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(good)))


def test_a_source_with_much_junk(spark):
    rng = random.Random(6)
    good, bad = corpus(rng)
    good, bad = good[:180], [" | ".join(w + "***" for w in rng.choices(bad[0].split(" | "), k=rng.randrange(30, 400))) for _ in range(120)]
    df = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(df).collect()}
    assert kept == set(range(len(good)))


def test_rare_sources_and_languages_are_judged_too(spark):
    good, bad = corpus(random.Random(7))
    rare = [("en", "rare"), ("xx", "a"), (None, None)]
    rows = [(i, t, "en", "a") for i, t in enumerate(good)] + [(1000 + i, t, *rare[i % 3]) for i, t in enumerate(good[:9] + bad[:9])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.keep_good(df).collect()} == {*range(len(good)), *range(1000, 1009)}


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert quality_rules.keep_good(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, None, None), (1, text, None, None), (None, text, "en", "a"), (2, None, "en", "a"), (3, "short", "", None)]
    verdicts = quality_rules.quality_verdicts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in verdicts) == [(0, True), (1, True), (1, True), (2, False), (3, False)]
    same = spark.createDataFrame([(i, text, "en", "a") for i in range(100)], schema)
    assert quality_rules.keep_good(same).count() == 100
