import random

from pyspark.sql import functions as F

from awardlens.llm import chat_format


def test_any_text_can_be_read_back(spark):
    rng = random.Random(6)
    # Made-up turns full of control strings.
    bits = ["<", "|", "<|", "|>", "<|end|>", "<|text|>", "<|start|>", "\\", "</s>", "<s>", "[INST]", "[/INST]", "s>", "INST]", "é", "\n", "<\\|", "$1", "🙂"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), "".join(rng.choices(bits, k=rng.randrange(9)))) for c in range(80) for t in range(c % 7 + 1)]
    turns += [(500, 0, "user", None), (500, 1, "assistant", "x" * 200000)]
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    written = chat_format.format_conversations(df.withColumn("parts", chat_format.text_parts(F.col("text"))).withColumn("place", F.lit(1)))
    read = written.select("conv_id", "n_turns", chat_format.turns_of(F.col("formatted")).alias("turns"), chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: (r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    for conv in {t[0] for t in turns}:
        own = [(role or "", text or "") for _, _, role, text in sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])]
        assert got[conv] == (len(own), own, "".join(text for role, text in own if role == "assistant"))


def test_attachments_become_numbered_placeholders(spark):
    image = ("image", None, "cat.png", 56, 30, None, None)
    sound = ("audio", None, "hello.wav", None, None, 2.5, None)
    pages = ("document", None, "terms.pdf", None, None, None, 3)
    odd = ("video", None, None, None, None, None, None)
    text = ("text", "look: ", None, None, None, None, None)
    turns = [(1, 0, "user", [text, image, text, sound]), (1, 1, "assistant", [text]), (1, 2, "user", [pages, odd]), (1, 3, "user", None)]
    df = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    r = chat_format.format_conversations(df).first()
    assert [t.text for t in spark.createDataFrame([(r.formatted,)], "f string").select(F.inline(chat_format.turns_of(F.col("f")))).collect()] == [
        "look: <|image:1|>look: <|audio:2|>", "look: ", "<|document:3|><|video:4|>", ""]
    assert [tuple(a) for a in r.attachments] == [(1, "image", "cat.png", 4), (2, "audio", "hello.wav", 63), (3, "document", "terms.pdf", 1536), (4, "video", None, 1)]


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    parts = chat_format.text_parts(F.col("text")).alias("parts")
    empty = spark.createDataFrame([], schema).select("*", parts)
    assert chat_format.format_conversations(empty).count() == 0
    rows = spark.createDataFrame([(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "n")], schema).select("*", parts)
    got = {r.conv_id: r.n_turns for r in chat_format.digests(rows).collect()}
    assert got == {1: 3, None: 1}
