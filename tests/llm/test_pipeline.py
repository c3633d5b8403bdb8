import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from awardlens.llm.token_counts import tokenizer_file
from awardlens.session import shared_dir


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(20)
    texts = {i: text(rng.randrange(40, 300)) for i in range(80)}
    texts |= {100: texts[3], 101: texts[4] + " end", 102: text(60) + " " + item + " " + text(60), 103: "too short", 104: None}
    texts[105] = text(80) + " write to someone@example.org today"  # a made-up address
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {*range(80), 105} - {4} <= set(left) | {4} and not {100, 102, 103, 104} & set(left)
    assert left[105] == texts[105].replace("someone@example.org", "[EMAIL]") and left[7] == texts[7]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)

    # Read the sequences back: pieces lie end to end, and the ids of each document are its text.
    model, ends, ids = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}, {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
        ids.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    read = {i: [t for _, piece in sorted(own.items()) for t in piece] for i, own in ids.items()}
    assert {i: (model.decode(own[:-1], skip_special_tokens=False), own[-1]) for i, own in read.items()} == {i: (t, 2) for i, t in left.items()}
    stored = os.listdir(shared_dir(spark).removeprefix("file:"))
    assert len([name for name in stored if name.startswith("packing-")]) == 1
    assert not [name for name in stored if name.startswith(("near-duplicates-", "personal-data-"))]
