"""Token counts and token ids of whole texts, from a tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.encoding import balanced_batches, encoder

_models: dict[str, object] = {}


def _model_counts(texts: pa.Array, path: str) -> np.ndarray:
    """Counts under a sentencepiece file, whose pieces may join a word and the sign behind it: texts are encoded whole."""
    if path not in _models:
        from sentencepiece import SentencePieceProcessor

        _models[path] = SentencePieceProcessor(model_file=path)
    batches = balanced_batches(text or "" for text in texts.to_pylist())
    return np.array([len(ids) for batch in batches for ids in _models[path].encode(batch, num_threads=1)], np.int64)


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text under a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, without added special tokens."""
    if path.endswith(".model"):
        return _model_counts(texts, path)
    return np.concatenate([np.empty(0, np.int64), *(sizes for _, _, sizes in encoder(path).encode(texts))])


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit, one row per input row; other
    columns of the input are ignored. A null text counts as empty: 0 bytes and
    0 tokens. Texts never leave their scan task, so nothing is shuffled.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = count_tokens(texts, tokenizer_path)
            yield pa.RecordBatch.from_arrays([doc_ids, sizes, pa.array(n_tokens), pa.array(n_tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_pieces(documents: DataFrame, tokenizer_path: str, piece_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut only texts longer than ``piece_tokens``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids, the
    piece's token ids as little-endian unsigned 32-bit numbers. A null or empty
    text is the end id alone.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * piece_tokens
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for first, ids, sizes in encoder(tokenizer_path).encode(texts):
                data, rows, done = ids.tobytes(), [], 0
                for doc_id, size in zip(doc_ids.slice(first, len(sizes)).to_pylist(), (4 * sizes).tolist(), strict=True):
                    text, done = data[done : done + size] + end, done + size
                    for piece, at in enumerate(range(0, len(text), width)):
                        part = text[at : at + width]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=list(kinds))

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
