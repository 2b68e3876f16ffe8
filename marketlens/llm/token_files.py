"""A corpus of token ids on disk, coded in 64-bit words (Simple-8b).

A word holds as many ids of one block as fit: its top four bits, the selector,
say how many ids of which width the other 60 bits hold. An id too wide for any
such row escapes into a word of its own. Blocks of ``BLOCK_IDS`` ids are coded
apart, and the word at which each one begins is kept, so that all blocks of a
segment are decoded together with array operations.

The files are Parquet, written by Spark, so a lost executor leaves no half of
one and any store that Spark writes will do. Each row is a segment: a run of
documents in order of doc_id, with their ids in code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder

BLOCK_IDS = 256
#: Selectors 1 to 13: how many ids a word holds, and the bits of each. Selector 14 is an id of up to 60 bits.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_HELD = np.array([0, *(held for held, _ in LAYOUTS)], np.uint8)
#: Ids of a block while it is coded: a word that begins in the block may reach beyond its end.
_ROW_IDS = BLOCK_IDS + LAYOUTS[0][0]

SEGMENT = "part int, segment int, doc_ids array<long>, sizes array<int>, n_ids long, block_starts array<int>, words binary"


def _widest(bits: np.ndarray) -> dict[int, np.ndarray]:
    """For each number of ids that a word can hold, the bits of the widest of so many ids from each place on."""
    widest = {1: bits}
    for held, first, second in ((2, 1, 1), (3, 2, 1), (4, 2, 2), (5, 4, 1), (6, 4, 2), (7, 4, 3), (8, 4, 4), (10, 8, 2), (12, 8, 4), (15, 8, 7), (20, 12, 8), (30, 15, 15), (60, 30, 30)):
        widest[held] = widest[first].copy()
        np.maximum(widest[first][:-first], widest[second][first:], out=widest[held][:-first])
    return widest


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned ids: the 64-bit words, and the word at which each block of ``BLOCK_IDS`` ids begins."""
    blocks = -(-len(ids) // BLOCK_IDS)
    rows = np.zeros((blocks, _ROW_IDS), np.uint64)  # room behind each block, so that its last word may be short
    rows[:, :BLOCK_IDS].flat[: len(ids)] = ids
    rows = rows.ravel()
    widest = _widest(np.frexp(rows.astype(np.float64))[1].astype(np.uint8))
    # Where a layout fits, all later ones do, as they hold fewer and wider ids: each that does not moves the choice on.
    selectors = np.ones(len(rows), np.uint8)
    for held, bits in LAYOUTS[:-1]:
        selectors += widest[held] > bits
    # All blocks step from word to word at the same time.
    first_places = np.arange(blocks) * _ROW_IDS
    begins = np.zeros(len(rows), bool)
    places, ends = first_places, first_places + np.minimum(BLOCK_IDS, len(ids) - np.arange(blocks) * BLOCK_IDS)
    while len(places):
        begins[places] = True
        places = places + _HELD[selectors[places]]
        places, ends = places[places < ends], ends[places < ends]
    begins = np.flatnonzero(begins)
    chosen = selectors[begins]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (held, bits) in enumerate(LAYOUTS, 1):
        filled = np.flatnonzero(chosen == selector)
        places, word = begins[filled], words[filled]
        for slot in range(held if len(filled) else 0):
            word |= rows[places + slot] << np.uint64(bits * slot)
        words[filled] = word
    return words, np.searchsorted(begins, first_places).astype(np.int32)


def decode_ids(words: np.ndarray, block_starts: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` coded."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    before = np.cumsum(_HELD[selectors], dtype=np.int64) - _HELD[selectors]
    # A block's last word may have room left, so places are counted from each block's start.
    shifts = np.arange(len(block_starts)) * _ROW_IDS - before[block_starts]
    places = before + np.repeat(shifts, np.diff(np.append(block_starts, len(words))))
    rows = np.zeros(len(block_starts) * _ROW_IDS, np.uint32)
    for selector, (held, bits) in enumerate(LAYOUTS, 1):
        filled = np.flatnonzero(selectors == selector)
        begins, word, mask = places[filled], words[filled], np.uint64((1 << bits) - 1)
        for slot in range(held if len(filled) else 0):
            rows[begins + slot] = (word >> np.uint64(bits * slot)) & mask
    return rows.reshape(-1, _ROW_IDS)[:, :BLOCK_IDS].ravel()[:count]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text, each with ``end_id`` behind it, in ascending order of doc_id.

    ``folder`` must not exist yet. A null or empty text is the end id alone. Each
    row of ``documents`` (doc_id, text) is written for itself, even where ids
    repeat; rows without an id come first. Further columns are ignored.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = 0
        for batch in batches:
            for first, ids, sizes in encoder(tokenizer_path).encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                words, block_starts = encode_ids(ids.astype(np.uint64))
                part = batch.column(2)[0].as_py()
                row = {
                    "part": part,
                    "segment": segment,
                    "doc_ids": batch.column(0).slice(first, len(sizes)).to_pylist(),
                    "sizes": sizes + 1,
                    "n_ids": len(ids),
                    "block_starts": block_starts,
                    "words": words.astype("<u8").tobytes(),
                }
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)], names=list(row))
                segment += 1

    # The text's hash splits the rows of an id that repeats without end.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(coded, SEGMENT).write.parquet(folder, compression="none")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: doc_id, start (the ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    # Starts come from the counts alone: first of the parts, one row for each, then of the segments within a part.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("all_ids"))
    parts = parts.select("part", (F.sum("all_ids").over(Window.orderBy("part")) - F.col("all_ids")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = segments.select("part", "segment", within.alias("within")).join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("within")).alias("start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):  # a segment holds about a megabyte of texts
                start, doc_ids, sizes, n_ids, block_starts, words = (column[place] for column in batch.columns)
                data = decode_ids(np.frombuffer(words.as_py(), "<u8"), block_starts.values.to_numpy(), n_ids.as_py()).astype("<u4").tobytes()
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                ids = pa.array([data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), ids], names=["doc_id", "start", "n_tokens", "ids"])

    joined = segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "sizes", "n_ids", "block_starts", "words")
    return joined.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")
