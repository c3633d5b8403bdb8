"""Repairs against a search over all edits of short, made-up conversations."""

import hashlib
import itertools
import random
import re

from awardlens.llm import conversation_repair as cr

BLANKS = " \t\n\x0b\f\r"


def faults_of(rows):
    """The first fault of each (role, text)."""
    found, seen = [], set()
    for role, text in rows:
        said = text.strip(BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def plain_repair(rows):
    """Cheapest edits, ASCII-least among equals, by trying every edit of every row with up to two insertions."""
    faults, best = faults_of(rows), None
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]
    for edits in itertools.product(*choices):
        for n in range(3):
            for at in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                for roles in itertools.product(["Iu", "Ia"], repeat=n):
                    steps = []
                    for i in range(len(rows) + 1):
                        steps += [(r, None) for a, r in zip(at, roles) if a == i]
                        steps += [(edits[i], i)] if i < len(rows) else []
                    kept = [(e, i) for e, i in steps if e != "D"]
                    out = [(rows[i][0] if e == "K" else {"u": "user", "a": "assistant"}[e[1]], "" if i is None else rows[i][1]) for e, i in kept]
                    if not re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                        continue
                    cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e[0]] for e, _ in steps)
                    cost += sum(5 for e, i in kept if i is not None and faults[i] == "truncated")
                    found = cost, "".join(e[0] for e, _ in steps), out
                    best = min(best or found, found)
    return best


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why? ", "so then", "", " \n", "A long one.\n", "b"]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(n)]


def repaired(df):
    digests = {r.conv_id: r for r in cr.repair_digests(df).collect()}
    return digests


def test_repairs_match_all_edits(spark):
    rng = random.Random(4)
    conversations = {i: made_up(rng, rng.randrange(1, 6)) for i in range(120)}
    rows = [(i, turn, role, text, "x") for i, own in conversations.items() for turn, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    got = repaired(df)
    assert got.keys() == conversations.keys()
    for i, own in conversations.items():
        cost, audit, out = plain_repair(own)
        faults, initials = faults_of(own), [role[:1] for role, _ in own]
        assert (got[i].cost, got[i].audit) == (cost, audit), own
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_a_long_conversation_is_solved_in_stretches(spark):
    rng = random.Random(9)
    own = [(role, f"{i % 700} {text}") for i, (role, text) in enumerate(made_up(rng, 3000))]
    whole = cr.join_stretches([cr._block_paths([(r[:1], f) for r, f in zip([r for r, _ in own], faults_of(own))], cr.START)], [cr.START], ("good",))
    df = spark.createDataFrame([(5, i, r, t) for i, (r, t) in enumerate(own)] + [(6, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    got = repaired(df)
    assert (got[5].cost, got[5].audit) == whole["good",]
    assert (got[6].cost, got[6].audit) == (2, "D")


def test_gaps_nulls_and_repeated_rows(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "Hello."),
        (2, None, None, None), (None, 1, "user", "One."), (None, 2, "assistant", "Two."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repaired(df)
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (3, 1, 1, 2, "KKDK")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 2, "D")
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert not repaired(df.limit(0))
