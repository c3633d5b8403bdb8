"""Write conversations as single training texts, with a loss mask and placeholders for attachments.

A turn's content is a list of typed parts. Each part is visited in order: text
is kept, with control strings inside it made harmless; an image, a recording or
a document becomes a numbered placeholder whose reference and size in tokens
are recorded. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|start|>", "<|text|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
# Control strings of this template and of other common ones: <|name|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(<(?=\\*\|)|</?(?=\\*s>)|\[/?(?=\\*INST\]))"
_ESCAPED = r"(<(?=\\+\|)|</?(?=\\+s>)|\[/?(?=\\+INST\]))\\"


def escape(text: Column) -> Column:
    """Put a backslash into every control string; one more if it has some already."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def text_parts(text: Column) -> Column:
    """The parts of a turn that is text alone; null text is empty."""
    absent = [F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *absent)).cast(PARTS)


def attachment_tokens(part: Column, patch: int = 28, per_second: int = 25, per_page: int = 512) -> Column:
    """Tokens that an attachment takes in the model's input; at least one."""
    patches = F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)
    size = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * per_second))
        .when(part["type"] == "document", part["pages"] * per_page)
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation, from rows (conv_id, turn, role, parts).

    Gives ``n_turns``; ``formatted``; ``loss_spans``, the assistant texts as
    (offset, length) in UTF-8 bytes of ``formatted``; and ``attachments`` in
    order (number, type, ref, tokens), as numbered in the placeholders.

    Turns are ordered by ``turn``, null first, equal ones by role and content;
    repeated rows are repeated turns. A null role is empty, null parts are none,
    and a part of unknown type without text is an attachment of one token. Other
    columns are ignored and an empty table gives no rows. A conversation has to
    fit into one string.
    """
    attached = F.filter("parts", lambda p: p["type"] != "text")
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    rows = rows.withColumn("parts", F.transform("parts", lambda p: p.withField("type", F.coalesce(p["type"], F.lit("text")))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"place": F.row_number().over(order), "seen": F.coalesce(F.sum(F.size(attached)).over(so_far), F.lit(0))})

    def visited(part: Column, i: Column) -> Column:
        number = F.col("seen") + F.size(F.filter(F.slice("parts", 1, i + 1), lambda p: p["type"] != "text"))
        mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), number.cast("string"), F.lit("|>"))
        return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(mark)

    rows = rows.select(
        "conv_id",
        "place",
        "role",
        F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE)).alias("head"),
        F.array_join(F.transform("parts", visited), "").alias("body"),
        F.transform(
            attached,
            lambda p, i: F.struct(
                (F.col("seen") + i + 1).alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), attachment_tokens(p).alias("tokens")
            ),
        ).alias("attachments"),
    )
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.octet_length("head"))
    turn = F.struct(
        "place",
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.when(F.col("role") == "assistant", F.struct("offset", F.octet_length("body").cast("long").alias("length"))).alias("loss"),
        "attachments",
    )
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.text", "").alias("formatted"),
            F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, one after another."""
    raw = formatted.cast("binary")
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(raw, (s["offset"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), ""
    )


def turns_of(formatted: Column) -> Column:
    """Roles and contents read back from a formatted conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|text\|>")
        return F.struct(unescape(F.substring(halves[0], len(START) + 1, 1 << 30)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, read)


def digests(turns: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, all read back from the formatted text and its mask."""
    written = format_conversations(turns)
    lines = F.transform(turns_of(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return written.select(
        "conv_id", F.array_join(lines, "").alias("lines"), F.size(lines).cast("long").alias("n_turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted",
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
