"""Find and remove personal data, and the words that would give it away.

Addresses and numbers (the protected entities) are found by pattern. Then the
corpus tells which words reveal one. As most entities occur only once, words are
also counted for the groups an entity belongs to: its kind, and its mail domain
or first digits. A word's information about a group is their pointwise mutual
information, ``log(N * both / (word * group))`` over all documents, where
``both`` counts those with the word close to a member. Divided by the group's
own information ``log(N / group)`` it says how much is disclosed: 1 if the word
occurs nowhere else. Words beyond a threshold are spans of kind ``term``
wherever they stand in a document that holds a member.
Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.llm.columns import let
from awardlens.llm.storage import stored

# Matches start where no earlier start could match, and never give back what
# they took, so that long runs of letters or digits are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}
# What a text must contain to have a match; cheaper to look for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
_CONTEXT = 80
_FOUND = "array<struct<kind:string,place:int,match:string,gap_chars:bigint,gap_bytes:bigint,before:string,behind:string>>"


def _passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double, less 9 if over 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.try_cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").try_cast("int").between(0, 255).eqNullSafe(True))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _whole_words(context: Column, outermost: str) -> Column:
    """``context`` without the outermost word if that may go on beyond it."""
    return F.when(F.char_length(context) > _CONTEXT, F.regexp_replace(context, outermost, "")).otherwise(context)


def _matches(text: Column, kind: str) -> Column:
    """Each match with the lengths of the gap before it and the nearest text on both sides."""
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    found = let(
        F.split(text, PATTERNS[kind]),
        lambda gaps: F.transform(
            matches,
            lambda match, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("place"),
                match.alias("match"),
                F.char_length(gaps[i]).cast("long").alias("gap_chars"),
                F.octet_length(gaps[i]).cast("long").alias("gap_bytes"),
                _whole_words(F.right(gaps[i], F.lit(_CONTEXT + 1)), r"^\S+").alias("before"),
                _whole_words(F.left(gaps[i + 1], F.lit(_CONTEXT + 1)), r"\S+$").alias("behind"),
            ),
        ),
    )
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_FOUND))


def entity_spans(docs: DataFrame) -> DataFrame:
    """Every valid address or number in ``docs`` (id, digest, text), once for equal rows.

    Rows (id, digest, kind, match, before, behind) with ``start`` and ``end`` in
    code points and ``start_byte`` and ``end_byte`` in UTF-8 bytes, ends exclusive.
    """
    found = docs.select("id", "digest", F.inline(F.concat(*(_matches(F.col("text"), kind) for kind in PATTERNS))))
    found = found.repartition("id", "digest").dropDuplicates(["id", "digest", "kind", "place"])
    so_far = Window.partitionBy("id", "digest", "kind").orderBy("place")
    chars, octets = F.char_length("match"), F.octet_length("match")
    return (
        found.withColumns(
            {"end": F.sum(F.col("gap_chars") + chars).over(so_far), "end_byte": F.sum(F.col("gap_bytes") + octets).over(so_far)}
        )
        .withColumns({"start": F.col("end") - chars, "start_byte": F.col("end_byte") - octets})
        .where(_valid(F.col("kind"), F.col("match")))
        .drop("place", "gap_chars", "gap_bytes")
    )


def _nearby(side: str, words: int) -> Column:
    """The words of letters among the ``words`` nearest on one side of an entity, in lower case."""
    # Letters that touch those of the entity are part of a longer word.
    inner, cut = (r"^\p{L}", r"\p{L}+$") if side == "before" else (r"\p{L}$", r"^\p{L}+")
    text = F.when(F.col("match").rlike(inner), F.regexp_replace(side, cut, "")).otherwise(F.col(side))
    tokens = F.filter(F.split(text, r"(?U)\s+"), lambda t: t != "")
    nearest = F.slice(F.reverse(tokens) if side == "before" else tokens, 1, words)
    return F.transform(nearest, lambda t: F.lower(F.regexp_extract(t, r"^\p{P}*(\p{L}+)\p{P}*$", 1)))


def _groups() -> Column:
    """What an entity belongs to: itself, its mail domain or first digits, and its kind."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    shared = (
        F.when(F.col("kind") == "email", F.lower(F.substring_index("match", "@", -1)))
        .when(F.col("kind") == "ip", F.substring_index("match", ".", 2))
        .when(F.col("kind") == "card", F.left(digits, F.lit(6)))  # the issuer
        .otherwise(F.left(digits, F.lit(4)))  # country and area
    )
    return F.array(F.concat_ws("=", "kind", "match"), F.concat_ws(":", F.col("kind"), shared), F.col("kind"))


def disclosing_terms(docs: DataFrame, entities: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Spans of the words that disclose at least ``threshold`` of an entity in the same text, or of a group it belongs to.

    Words are judged by how often they are near: among the ``words`` next ones on
    either side. Those that disclose are marked wherever they stand in the text.
    The counts cover all of ``docs``.
    What is disclosed is smoothed by ``n / (n + 1)``, where ``n`` is the number
    of different texts with the word near a member, or of different members if
    that is less, so that copies of one text, or one address, prove nothing
    about a group.
    """
    near = stored(
        entities.select("id", "digest", "match", _groups().alias("groups"), F.explode(F.concat(_nearby("before", words), _nearby("behind", words))).alias("word"))
        .where("word != ''"),
        "words-near-entities",
    )
    holding = F.count_distinct(F.struct("id", "digest"))
    held = entities.select("id", "digest", F.explode(_groups()).alias("group"))
    holders = held.groupBy("group").agg(holding.alias("n_group"))
    texts, members = F.count_distinct("digest"), F.count_distinct("match")
    seen = F.when(F.col("group").contains("="), texts).otherwise(F.least(texts, members))
    pairs = near.select("id", "digest", "match", "word", F.explode("groups").alias("group")).groupBy("word", "group")
    pairs = pairs.agg(holding.alias("both"), seen.alias("n")).withColumn("certain", F.col("n") / (F.col("n") + 1))
    # No word discloses more than all of a group, so the others cannot reach the threshold.
    pairs = stored(pairs.where(F.col("certain") >= threshold), "word-group-pairs")
    pairs = stored(pairs.join(holders, "group"), "word-group-counts")
    in_text = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = docs.select(F.explode(in_text).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    total = docs.count()
    information = F.log(total * F.col("both") / (F.col("n_word") * F.col("n_group")))
    enough = F.col("certain") * information >= threshold * F.log(total / F.col("n_group"))
    revealing = pairs.join(counts, "word").where((F.col("n_group") < total) & enough)
    by_group = stored(revealing.groupBy("group").agg(F.collect_list("word").alias("words")), "disclosing-words")
    by_text = held.distinct().join(by_group, "group").groupBy("id", "digest").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    return _occurrences(docs, stored(by_text, "words-to-find"))


def _occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every place of the ``words`` of ``wanted`` (id, digest, words) in the text with that id and digest."""
    present = F.array_intersect("words", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("present", "|"), F.lit(r")(?!\p{L})"))
    texts = _joined(docs, wanted, "inner").withColumn("present", present).where(F.size("present") > 0).withColumn("pattern", pattern)

    def sizes(gaps: Column) -> Column:
        found = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
        return F.transform(
            found,
            lambda word, i: F.struct(
                i.alias("place"),
                F.char_length(word).alias("chars"),
                F.octet_length(word).alias("bytes"),
                (F.char_length(gaps[i]) + F.char_length(word)).cast("long").alias("step"),
                (F.octet_length(gaps[i]) + F.octet_length(word)).cast("long").alias("step_bytes"),
            ),
        )

    so_far = Window.partitionBy("id", "digest").orderBy("place")
    return (
        texts.select("id", "digest", F.inline(let(F.split("text", F.col("pattern")), sizes)))
        .dropDuplicates(["id", "digest", "place"])
        .withColumns({"end": F.sum("step").over(so_far), "end_byte": F.sum("step_bytes").over(so_far)})
        .select("id", "digest", F.lit("term").alias("kind"), (F.col("end") - F.col("chars")).alias("start"), "end", (F.col("end_byte") - F.col("bytes")).alias("start_byte"), "end_byte")
    )


def _with_digest(df: DataFrame, id: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.select(F.col(id).alias("id"), F.xxhash64(whole).alias("digest"), whole.alias("text"))


def all_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", **terms) -> DataFrame:
    """Entity and term spans of ``docs``, stored: rows (id, digest of the text, kind, start, end, start_byte, end_byte)."""
    docs = _with_digest(docs, id, text)
    entities = stored(entity_spans(docs), "entities")
    columns = ["id", "digest", "kind", "start", "end", "start_byte", "end_byte"]
    spans = entities.select(columns).unionByName(disclosing_terms(docs, entities, **terms).select(columns))
    # Words inside an address are removed with it.
    is_term = F.col("kind") == "term"
    earlier = Window.partitionBy("id", "digest").orderBy("start", is_term).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max(F.when(~is_term, F.col("end"))).over(earlier), F.lit(0))
    return stored(spans.withColumn("covered", covered).where(~is_term | (F.col("end") > F.col("covered"))).select(columns), "spans")


def _joined(docs: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` (id, digest, ...) with what was found for the same id and text."""
    found = found.withColumnsRenamed({"id": "found_id", "digest": "found_digest"})
    same = (F.col("digest") == F.col("found_digest")) & F.col("id").eqNullSafe(F.col("found_id"))
    return docs.join(found, same, how).drop("found_id", "found_digest")


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", **terms) -> DataFrame:
    """Each row's id with its spans, an array (kind, start, end) by kind as in ``KINDS``, then start.

    Places are in code points, ends exclusive. A null text is empty. Repeated
    rows each get the same spans, other columns are left out, and an empty table
    gives no rows. ``terms`` are the settings of ``disclosing_terms``.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    spans = all_spans(docs, id, text, **terms).groupBy("id", "digest").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    rows = _joined(_with_digest(docs, id, text).select("id", "digest"), spans)
    kept = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select(F.col("id").alias(id), F.coalesce(kept, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))


def redact(docs: DataFrame, id: str = "doc_id", text: str = "text", labels: dict[str, str] = LABELS, **terms) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind's label.

    Overlapping spans get one label, that of the first. All other columns, and
    texts without spans (null ones too), stay as they are.
    """
    earlier = Window.partitionBy("id", "digest").orderBy("start_byte", "end_byte", "kind").rowsBetween(Window.unboundedPreceding, -1)
    label = F.element_at(F.create_map(*(F.lit(x) for pair in labels.items() for x in pair)), F.col("kind"))
    cut = F.struct("start_byte", "end_byte", "from", F.when(F.col("start_byte") >= F.col("from"), label).otherwise("").alias("label"))
    cuts = (
        all_spans(docs, id, text, **terms)
        .withColumn("from", F.coalesce(F.max("end_byte").over(earlier), F.lit(0)))
        .groupBy("id", "digest")
        .agg(F.sort_array(F.collect_list(cut)).alias("cuts"), F.max("end_byte").alias("tail"))
        .withColumnsRenamed({"id": "cut_id", "digest": "cut_digest"})
    )
    raw = F.col(f"docs.{text}").cast("binary")

    def kept(start: Column, end: Column | None = None) -> Column:
        size = F.greatest(end - start, F.lit(0)) if end is not None else F.lit((1 << 31) - 1)
        return F.substring(raw, (start + 1).cast("int"), size.cast("int")).cast("string")

    pieces = F.transform("cuts.cuts", lambda c: F.concat(kept(c["from"], c["start_byte"]), c["label"]))
    clean = F.when(F.col("cuts.cuts").isNull(), F.col(f"docs.{text}")).otherwise(F.concat(F.array_join(pieces, ""), kept(F.col("cuts.tail"))))
    same = (F.xxhash64(F.coalesce(F.col(f"docs.{text}"), F.lit(""))) == F.col("cuts.cut_digest")) & F.col(f"docs.{id}").eqNullSafe(F.col("cuts.cut_id"))
    columns = [clean.alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns]
    return docs.alias("docs").join(cuts.alias("cuts"), same, "left").select(columns)
