"""Count the tokens of texts with a SentencePiece model."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
# A space after another character, with text behind it. "▁" is how the model writes a space.
_BOUNDARY = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splits_at_spaces(encode) -> bool:
    """Whether a text may be cut at a space: the space then becomes the next piece's own word start.

    True for models that keep spaces as they are, put one before each text and
    have no token that goes on after a space.
    """
    cuts = [("a b", "a", "b"), ("word.   next", "word.", "  next"), ("1\n 2", "1\n", "2")]
    return all(encode(whole) == encode(left) + encode(right) for whole, left, right in cuts)


def pieces_of(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe space after every ``size`` characters, leaving that space out."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def byte_batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes each, one text at least."""
    start = filled = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if filled and filled + n > size:
            yield texts[start:i]
            start, filled = i, 0
        filled += n
    if start < len(texts):
        yield texts[start:]


def token_counter(model_file: str):
    """An Arrow function giving the number of tokens of each text; only lengths leave it."""

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        safe, vocabulary = splits_at_spaces(model.encode), range(model.get_piece_size())
        safe = safe and not any("▁" in model.id_to_piece(i).lstrip("▁") for i in vocabulary)
        for batch in batches:
            counts = []
            for texts in byte_batches(batch):
                pieces, owners = [], []
                for owner, text in enumerate(texts.to_pylist()):
                    own = pieces_of(text or "") if safe else [text or ""]
                    for piece in own:
                        pieces.append(piece)
                        owners.append(owner)
                totals = [0] * len(texts)
                for owner, ids in zip(owners, model.encode(pieces, num_threads=1)):
                    totals[owner] += len(ids)
                counts += totals
            yield pa.array(counts, pa.int64())

    return n_tokens


def with_token_counts(df: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    No begin or end tokens are counted and no text is cut short. ``model_file``
    must be readable on every machine. A null text counts as empty, repeated
    rows each get their counts, an empty table gives no rows, and existing
    columns of the three names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        df.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_counter(model_file)(whole)})
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
