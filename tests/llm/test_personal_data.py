import random
import re

from awardlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_entities_match_the_plain_patterns(spark):
    rng = random.Random(8)
    # Numbers and addresses made up for this test.
    parts = ["a@b.co", "x.y+z@mail.example.org", "@", ".", "-", " ", "  ", "é", "🙂", "\n", "1.2.3.4", "256.1.1.1", "007.0.0.1", "12", "4111 1111 1111 1111",
             "5500-0000-0000-0004", "+1 (555) 010-9999", "+49 30 1234567", "+", "(", "_", "%", "word", "4", "0" * 30]
    texts = [None, "", "a" * 30000, "1" * 30000, "+1" + " " * 30000, "a@" + "b." * 20000, "mail a@b.co"] + ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(700)]
    texts.append(" ".join(rng.choices(parts, k=4000)))
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "term"] for r in personal_data.find_personal_data(df).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_redaction_keeps_everything_else(spark):
    texts = [None, "clean é", "é write to a@b.co or +49 30 1234567!", "a@1.2.3.4", "a@b.co"]  # made-up addresses
    df = spark.createDataFrame([(i, "L", t, i) for i, t in enumerate(texts)], "doc_id int, label string, text string, `from` int")
    got = personal_data.redact(df).orderBy("doc_id")
    assert got.columns == df.columns
    assert [r.text for r in got.collect()] == [None, "clean é", "é write to [EMAIL] or [PHONE]!", "[EMAIL]", "[EMAIL]"]


def test_words_that_disclose_an_entity(spark):
    # Made-up people: "zorblat" is only ever said next to one address, "please" everywhere.
    texts = [f"on day{i} please write to agent zorblat at z@x.org for file {i}" for i in range(8)]
    texts += [f"on day please write to the office for file number {i} a" for i in range(60)]
    texts += [texts[0]] * 20 + ["please ask for quexol first at q@x.org now"] * 30
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        terms = {texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"}
        assert terms == ({"agent", "zorblat"} if "zorblat" in texts[r.doc_id] else set())


def test_words_that_disclose_addresses_seen_once(spark):
    # Made-up people and firms: every address and number occurs once, "vextrin" only near those of one firm.
    texts = [f"on day{i} please write to the vextrin desk at p{i}@vextrin-mail.org for file {i}" for i in range(12)]
    texts += [f"on day{i} please write to the {'abcdefghijkl'[i] * 4} desk at p{i}@other{i}.org for file {i}" for i in range(12)]
    texts += [f"on day please write to the office desk at noon for file number {i} a" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        terms = {texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"}
        assert terms == ({"vextrin"} if r.doc_id < 12 else set())


def test_disclosing_words_go_everywhere_in_the_text(spark):
    # Made-up people: "Zorblat" stands next to the address, at a line's end, and again far away.
    far = "and then the usual long story goes on " * 5
    texts = [f"é Zorblat,\nz@zorblat.org\n{i} {far}until ZORBLAT left; zorblats stayed" for i in range(12)]
    texts += [f"é {far}until he left; zorblats stayed {i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.redact(df).collect():
        i = r.doc_id
        assert r.text == (f"é [REMOVED],\n[EMAIL]\n{i} {far}until [REMOVED] left; zorblats stayed" if i < 12 else texts[i])


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert personal_data.find_personal_data(spark.createDataFrame([], schema)).count() == 0
    assert personal_data.redact(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a@b.co"), (1, "a@b.co"), (1, "a@b.co"), (1, "x a@b.co")], schema)
    got = sorted((r.doc_id or 0, r.spans[0].start, len(r.spans)) for r in personal_data.find_personal_data(rows).collect())
    assert got == [(0, 0, 1), (1, 0, 1), (1, 0, 1), (1, 2, 1)]
