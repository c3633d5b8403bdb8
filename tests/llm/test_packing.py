import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from awardlens.llm import packing
from awardlens.llm.token_counts import tokenizer_file

FILE = "byte_bpe_50k.json"


def test_words_encode_like_whole_texts():
    rng = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "word", "it's", "É", "日本", "1.5", "🙂", "<|endoftext|>", "..."]
    texts = ["", " ", "a ", " a", "a\n b", "a \nb", "a   b"] + ["".join(rng.choices(parts[: rng.choice([14, 16])], k=rng.randrange(30))) for _ in range(2000)]
    want = Tokenizer.from_file(tokenizer_file(FILE))
    got = packing.ByteLevelEncoder(tokenizer_file(FILE)).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == want.encode(text, add_special_tokens=False).ids, repr(text)


def packed_lengths(patterns, size):
    total = Counter()
    for runs, room, count in patterns:
        assert sum(n * times for n, times in runs) + room == size and room >= 0 and count > 0
        for n, times in runs:
            total[n] += times * count
    return total


def test_packings_hold_every_document_once():
    rng = random.Random(2)
    for size, n in ((10, 5), (64, 300), (1024, 5000), (1024, 40)):
        lengths = Counter(rng.randint(1, size) for _ in range(n))
        first = packing.best_fit([], lengths, size)
        best = packing.evolve([], lengths, size, 30, 1)
        assert packed_lengths(first, size) == packed_lengths(best, size) == lengths
        assert packing.n_sequences(best) <= packing.n_sequences(first)


def test_best_fit_packs_like_one_at_a_time():
    rng = random.Random(4)
    for _ in range(30):
        lengths = Counter(rng.choices(range(1, 40), k=200))
        rooms = []
        for n in sorted(lengths.elements(), reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 40) - n)
        assert packing.n_sequences(packing.best_fit([], lengths, 40)) == len(rooms)


def test_evolution_is_no_worse_than_best_fit():
    lengths = {44: 40, 24: 40, 23: 40, 9: 40, 30: 60, 20: 60}
    first = packing.n_sequences(packing.best_fit([], lengths, 100))
    assert packing.n_sequences(packing.evolve([], lengths, 100, 300, 3)) <= first


def test_documents_are_packed_without_gaps(spark):
    rng = random.Random(3)
    texts = [None, "", "a b", "a b"] + [" ".join(rng.choices(["alpha", "beta", "gamma", "x"], k=rng.randrange(1, 1500))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, "g") for i, t in enumerate(texts)] + [(3, "a b", "g")], "doc_id long, text string, `group` string")
    rows = packing.pack_documents(df, tokenizer_file(FILE), size=256, keep_ids=True).collect()
    model = Tokenizer.from_file(tokenizer_file(FILE))
    whole, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length * 4 == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(r.ids) and (r.piece == 0 or r.length == 256)
        if r.doc_id != 3:
            assert r.start * 4 == len(whole.get(r.doc_id, b""))
            whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    for i, ids in whole.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*model.encode(texts[i] or "", add_special_tokens=False).ids, 2]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(FILE)).count() == 0
