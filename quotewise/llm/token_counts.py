"""Token counts of whole texts under a public tokenizer file.

Texts are encoded in Arrow batches cut by bytes, and only the lengths leave
the Python worker. A long text is split where no token can cross: at a single
space between letters or digits. SentencePiece puts such a space
back in front of every text, so the split drops it.

Defined cases: a missing text counts as empty, with no tokens; texts are
never truncated, and special strings inside them are read as the tokenizer's
library reads them by default.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.words import byte_slices

TOKEN_LIMIT = 4096
PIECE_CHARS = 16_384
SPACE_MARK = "▁"


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text about every ``size`` characters, at spaces that no token crosses."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and not (text[cut - 1].isalnum() and text[cut + 1 : cut + 2].isalnum()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        pieces.append(text[start:cut])
        start = cut + 1
    pieces.append(text[start:])
    return pieces


def _sentencepiece_lengths(path: str) -> Callable[[list[str]], list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    splits = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names)

    def lengths(texts: list[str]) -> list[int]:
        pieces = [safe_pieces(t) if splits else [t] for t in texts]
        counts = iter(model.encode([p for ps in pieces for p in ps], num_threads=1))
        return [sum(len(next(counts)) for _ in ps) for ps in pieces]

    return lengths


def _tokenizers_lengths(path: str) -> Callable[[list[str]], list[int]]:
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every text.

    ``tokenizer`` is a ``.model`` (SentencePiece) or ``.json`` (tokenizers)
    file found under the same path on every executor.
    """
    load = _sentencepiece_lengths if tokenizer.endswith(".model") else _tokenizers_lengths

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = load(tokenizer)
        for whole in batches:
            for batch in byte_slices(whole, "text", 1 << 20):
                texts = pc.fill_null(batch.column("text"), "")
                n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
                n_tokens = pa.array(lengths(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the whole documents table; the default file lies in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer)
