"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the ``SIZE`` smallest hashes of a text's distinct shingles.
Sketches of parts merge into the sketch of the whole, and two of them estimate
resemblance, containment and distinct counts without the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import column_shingles

#: Hashes kept for each text: estimates of a resemblance r err by about sqrt(r (1 - r) / SIZE).
SIZE = 128
_BITS = 48


def sketch(shingle_hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The smallest ``size`` values of sorted distinct 64-bit hashes, shortened to 48 bits."""
    return np.unique(shingle_hashes[:size] >> np.uint64(64 - _BITS))


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of everything that the given sketches describe."""
    return np.unique(np.concatenate(sketches))[:size]


def distinct_count(values: np.ndarray, size: int = SIZE) -> float:
    """Distinct shingles behind a sketch: exact below ``size``, else estimated from the largest value kept."""
    return float(len(values)) if len(values) < size else (size - 1) * 2.0**_BITS / float(values[-1])


def resemblance(left: np.ndarray, right: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of shingles that both have among all that either has; 1 for two empty sketches."""
    both = merge(left, right, size=size)
    if not len(both):
        return 1.0
    return float((np.isin(both, left, assume_unique=True) & np.isin(both, right, assume_unique=True)).mean())


def containment(inner: np.ndarray, outer: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first one's shingles that the second has too; 1 if the first is empty."""
    if not len(inner):
        return 1.0
    shared = resemblance(inner, outer, size) * distinct_count(merge(inner, outer, size=size), size)
    return min(1.0, shared / distinct_count(inner, size))


def encode(values: np.ndarray) -> str:
    """A sketch as text: six bytes for each value, in base 64."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    """The inverse of :func:`encode`."""
    parts = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    padded = np.zeros((len(parts), 8), np.uint8)
    padded[:, 2:] = parts
    return padded.view(">u8").ravel().astype(np.uint64)


def fingerprint_batches(batches: Iterator[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Replace text columns of Arrow batches by their fingerprints, as :func:`fingerprint_texts` does for a frame."""
    for batch in batches:
        kept = [name for name in batch.schema.names if name not in columns]
        texts = [pa.array([encode(sketch(found)) for found in column_shingles(batch.column(name))], pa.string()) for name in columns]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *texts], names=[*kept, *columns.values()])


def fingerprint_texts(frame: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace whole texts by their fingerprints: ``columns`` maps each text column to its fingerprint's name.

    Other columns are kept. Null and empty texts, and texts without a word, have
    the empty fingerprint; texts of fewer than five words have one shingle. Rows
    stay in their tasks, so nothing is shuffled.
    """
    kept = [name for name in frame.columns if name not in columns and name not in columns.values()]

    schema = ", ".join([*(f"`{name}` {frame.schema[name].dataType.simpleString()}" for name in kept), *(f"`{name}` string" for name in columns.values())])
    return frame.select(*kept, *columns).mapInArrow(lambda batches: fingerprint_batches(batches, columns), schema)


def likeness(left: str, right: str) -> Column:
    """Column: the estimated resemblance of two fingerprint columns; null if either is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else 1.0 if x == y else resemblance(decode(x), decode(y)) for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare(left, right)
