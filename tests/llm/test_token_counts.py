import random

from sentencepiece import SentencePieceProcessor

from awardlens.llm import token_counts


def test_counts_match_whole_texts(spark):
    model_file = token_counts.tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    parts = [" ", "  ", "   ", "\n", "\t", "word", "▁", "é", "日本", "</s>", "<s>", "x" * 50, "1.5", "🙂"]
    texts = [None, "", " ", "a ", " a"] + ["".join(rng.choices(parts, k=k)) for k in (3, 50, 60000, 90000)] + [" " * 90000, "y" * 70000]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    got = token_counts.with_token_counts(df, model_file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(model.encode(t or "")) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [r.n_tokens > 4096 for r in got]


def test_pieces_restore_the_text():
    text = "one two  three   four " * 20
    assert " ".join(token_counts.pieces_of(text, 7)) == text
    assert len(list(token_counts.pieces_of(text, 7))) > 20


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert token_counts.with_token_counts(empty, token_counts.tokenizer_file("piece_bpe_32k.model")).count() == 0
