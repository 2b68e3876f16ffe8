"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, what block-diagonal attention computes). Pieces are
placed longest first into the open sequence that fits all three and scores best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written_table
from marketlens.llm.tokens import token_pieces

#: Pieces packed together. A group leaves at most about one sequence half full.
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: float, weights=(1.0, 0.05, 0.2), rule: str = "dot") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and token offset of each piece.

    ``rule`` picks among the sequences that fit a piece in every dimension:
    ``dot`` takes the smallest weighted dot product of the piece's demand and
    the capacity left, ``norm`` the smallest weighted norm of what would remain.
    Equal scores go to the oldest sequence.
    """
    demand = np.stack([lengths / max_tokens, np.full(len(lengths), 1 / max_documents), lengths.astype(float) ** 2 / max_attention], axis=1)
    if len(demand) and demand.max() > 1 + 1e-9:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weight = np.asarray(weights, float)
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    names, filled = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = demand.min(axis=0) if len(demand) else demand
    count = used = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = demand[item]
        room = left[:count]
        fits = np.flatnonzero((room >= need - 1e-12).all(axis=1))
        if len(fits):
            after = room[fits]
            score = after @ (need * weight) if rule == "dot" else ((after - need) ** 2) @ weight
            slot = int(fits[np.argmin(score)])
        else:
            slot, count = count, count + 1
            left[slot], names[slot], filled[slot] = 1.0, used, 0
            used += 1
        numbers[item], offsets[item] = names[slot], filled[slot]
        filled[slot] += lengths[item]
        left[slot] -= need
        if (left[slot] < smallest - 1e-12).any():  # full: nothing fits any more
            count -= 1
            left[slot], names[slot], filled[slot] = left[count], names[count], filled[count]
    return numbers, offsets


def pack(pieces: DataFrame, max_tokens: int = 4096, max_documents: int | None = None, max_attention: float | None = None, rule: str = "dot") -> DataFrame:
    """Give every piece (doc_id, piece, length and further columns) a sequence_id and an offset in it.

    Offsets are gapless from 0 in each sequence. Pieces are dealt pseudorandomly
    into groups of about ``GROUP_PIECES`` that are packed side by side, so a
    group's task holds a bounded number of small rows at any input size.
    ``max_documents`` and ``max_attention`` default to limits that only the
    token capacity can reach. An empty table gives an empty result; repeated
    rows are packed as often as they stand there. Further columns order pieces
    that are otherwise alike, so keep them few and small.
    """
    documents, attention = max_documents or max_tokens, max_attention or float(max_tokens) ** 2
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    columns = [field for field in pieces.schema if field.name not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    order = list(dict.fromkeys(["length", "doc_id", "piece", *(field.name for field in columns)]))

    def packed(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop(columns="_group").sort_values(order, ascending=[False] + [True] * (len(order) - 1), kind="stable")
        numbers, offsets = best_fit(frame["length"].to_numpy(), max_tokens, documents, attention, rule=rule)
        return frame.assign(sequence_id=numbers * groups + key[0], offset=offsets)

    dealt = pieces.select(*[field.name for field in columns]).withColumn("_group", F.pmod(F.xxhash64(*[field.name for field in columns]), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096) -> DataFrame:
    """Tokenize every document and pack it into as few sequences of ``max_tokens`` as best fit finds.

    One row per piece: doc_id, piece, start, length, ids (little-endian unsigned
    32-bit numbers), sequence_id, offset. The ids of a sequence are those of its
    pieces in order of offset. Only documents longer than a sequence are cut.
    """
    # doc_id may repeat, so the ids find their places by a number that is written with them.
    # Half of each id's bytes are zero in most vocabularies, which zstd saves and faster codecs do not.
    pieces = written_table(token_pieces(documents, tokenizer_path, max_tokens).withColumn("_row", F.monotonically_increasing_id()), "zstd")
    places = pack(pieces.select("doc_id", "piece", "length", "_row"), max_tokens).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")
