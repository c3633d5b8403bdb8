"""Steps that return the columns of documents keep those that are named like the steps' own."""

from pyspark.sql import functions as F

from awardlens.llm import decontamination, personal_data, quality_rules, simhash

NAMES = ["id", "digest", "row", "print", "component_id", "kept_id", "kept_digest", "one", "own", "hit", "good_id", "good_digest", "kept",
         "docs", "cuts", "cut_id", "cut_digest", "tail", "kind", "start", "spans", "features", "distance"]


def test_columns_with_clashing_names_are_kept(spark):
    words = "the quick brown fox jumps over one lazy dog and runs far away into woods near town"
    # The address is made up.
    rows = [(1, words, "en", "web"), (2, words, "en", "web"), (3, f"write to ann@example.org about {words} now please", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in NAMES})
    items = spark.createDataFrame([(1, "nothing in these ten words occurs in any of those texts")], "item_id long, text string")
    steps = {
        "quality": (quality_rules.keep_good(docs), {1, 2, 3}),
        "duplicates": (simhash.keep_one_of_each_group(docs), {1, 3}),
        "benchmark": (decontamination.without_contaminated(docs, items), {1, 2, 3}),
        "personal data": (personal_data.redact(docs), {1, 2, 3}),
    }
    for name, (result, ids) in steps.items():
        assert result.columns == docs.columns, name
        found = {r.doc_id: r for r in result.collect()}
        assert set(found) == ids, name
        assert all(r[n] == f"{n}{i}" for i, r in found.items() for n in NAMES), name
    assert "[EMAIL]" in {r.doc_id: r.text for r in steps["personal data"][0].collect()}[3]
