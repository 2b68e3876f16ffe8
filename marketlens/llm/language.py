"""Language identification with string kernels.

A text is the set of its byte n-grams of one to three bytes. The blended
spectrum kernel of two texts is the mean over n of the cosine of their n-gram
sets. One-versus-rest kernel ridge regression is fitted in the span of a few
landmark texts (the Nyström approximation), so a batch of texts is scored by
two matrix products: presence by landmarks, and kernel values by weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import text_blocks

UNDETERMINED = "und"

#: Slots of the n-gram sets for n of 1, 2 and 3; longer alphabets share slots by hashing.
SLOTS = (256, 4096, 8192)
_STARTS = (0, 256, 4352)
_WIDTH = sum(SLOTS)
_ROWS = 256

_LETTER = regex.compile(r"\p{L}")
#: Letters are lowered; all other ASCII is one separator.
_CLASSES = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Landmark n-gram sets (one row each, scaled) and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of n-gram presence for each text of a block."""
    found = np.zeros((len(offsets) - 1, _WIDTH), np.float32)
    flat = found.reshape(-1)
    classes = _CLASSES[data]
    base = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) * _WIDTH, np.diff(offsets))
    ends = offsets[1:]
    code = classes
    for n, (start, slots) in enumerate(zip(_STARTS, SLOTS, strict=True), 1):
        if n > 1:
            code = code[:-1] * np.uint32(0x01000193) ^ classes[n - 1 :]
            slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - slots.bit_length() + 1)
        else:
            slot = code
        places = base[: len(slot)] + slot + start
        if n > 1:  # an n-gram that begins in one text and ends in the next is replaced by one that has its place
            for back in range(1, n):
                across = ends[(ends >= back) & (ends - back < len(places))] - back
                places[across] = base[across] + start + 32
        flat[places] = 1
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Scale each n's slots so that products of rows are means of cosines."""
    for start, slots in zip(_STARTS, SLOTS, strict=True):
        part = found[:, start : start + slots]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(SLOTS))
    return found


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for begin in range(0, len(column), _ROWS):
        for _, data, offsets in text_blocks(column.slice(begin, _ROWS)):
            yield data, offsets


def fit_language_model(labelled: DataFrame, per_language: int = 1000, landmarks: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Learn from text and lang of labelled documents (doc_id, text, lang).

    About ``per_language`` whole texts of each language are drawn by a hash of
    doc_id; only their n-gram sets, of a fixed size each, reach the driver.
    The first ``landmarks`` of each language span the approximation. Rows
    without text or language are left out. Without any row the model knows no
    language.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, _WIDTH), np.float32), np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [row.tobytes() for block in _blocks(batch.column(2)) for row in np.packbits(presence(*block) > 0, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], names=["doc_id", "lang", "grams"])

    sample = drawn.select("doc_id", "lang", "text").mapInArrow(packed, f"doc_id {dict(labelled.dtypes)['doc_id']}, lang string, grams binary").toPandas()
    sample = sample.sort_values("doc_id", kind="stable").reset_index(drop=True)
    rows = scaled(np.unpackbits(np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1), axis=1)[:, :_WIDTH].astype(np.float32))
    chosen = np.sort(np.concatenate([np.asarray(places)[:landmarks] for places in sample.groupby("lang").indices.values()]))
    basis = rows[chosen]
    kernel = (rows @ basis.T).astype(np.float64)
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    # Rare languages weigh as much as frequent ones.
    weight = 1 / sample.groupby("lang")["lang"].transform("size").to_numpy()[:, None]
    normal = kernel.T @ (kernel * weight) + ridge * (basis @ basis.T).astype(np.float64) + 1e-8 * np.eye(len(basis))
    return LanguageModel(languages, basis, np.linalg.solve(normal, kernel.T @ (wanted * weight)).astype(np.float32))


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the given documents, from their whole texts alone.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    if the model knows no language. All other columns are kept except text and
    earlier columns of those two names.
    """
    kept = [name for name in documents.columns if name not in ("text", "lang_pred", "score")]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            lettered = np.array([bool(_LETTER.search(text.as_py() or "")) for text in texts], bool)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if model.languages and len(texts):
                margins = np.concatenate([scaled(presence(*block)) @ model.landmarks.T @ model.weights for block in _blocks(texts)])
                best = margins.argmax(axis=1)
                odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                score = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            names = np.array([*model.languages, UNDETERMINED], object)
            found = names[np.where(lettered & bool(model.languages), best, len(model.languages))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(score, pa.float64())], names=[*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept), "lang_pred string", "score double"])
    return documents.select(*kept, "text").mapInArrow(predicted, schema)
