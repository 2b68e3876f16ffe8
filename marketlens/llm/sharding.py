"""Sharding a corpus into contiguous runs of groups whose largest shard is as small as can be.

Rows with equal text stay together. They are gathered into a fixed number of
buckets by a hash of the text; the ordered bucket sizes are the atomic groups
that get cut into shards. Their number is a parameter, so the cuts are found on
the driver whatever the size of the corpus, and a bucket is far smaller than a
shard unless one text alone is that large.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKETS = 16_384
#: Rows of a bucket that are numbered by one task.
CELL_ROWS = 50_000


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all groups, by binary search over greedy checks."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            place = int(np.searchsorted(ends, filled + capacity, "right"))
            if place == len(ends):
                return True
            filled = int(ends[place - 1]) if place else 0
        return False

    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each ordered group: no shard exceeds the smallest feasible capacity, and the others are even below it.

    A group above an even share bounds the capacity by itself, so it gets a
    shard of its own and the rest is cut into the remaining shards.
    """
    sizes = np.asarray(sizes, np.int64)
    shard = np.zeros(len(sizes), np.int64)
    rest, taken = np.arange(len(sizes)), 0
    while len(rest) and shards - taken > 1 and sizes[rest].max() * (shards - taken) > sizes[rest].sum():
        largest = rest[np.argmax(sizes[rest])]
        shard[largest], taken = taken, taken + 1
        rest = rest[rest != largest]
    left = shards - taken
    capacity = smallest_capacity(sizes[rest], left)
    ends = np.concatenate(([0], np.cumsum(sizes[rest])))
    total, begin = ends[-1], 0
    for number in range(left):
        after = left - number - 1
        latest = int(np.searchsorted(ends, ends[begin] + capacity, "right")) - 1
        earliest = len(rest)
        for _ in range(after):  # the later shards must still hold what this one leaves
            earliest = int(np.searchsorted(ends, ends[earliest] - capacity, "left"))
        even = int(np.searchsorted(ends, ends[begin] + (total - ends[begin]) / (after + 1)))
        even -= bool(even > begin and even <= len(rest) and ends[even] + ends[even - 1] > 2 * (ends[begin] + (total - ends[begin]) / (after + 1)))
        cut = min(max(even, earliest, begin), latest) if after else len(rest)
        shard[rest[begin:cut]] = taken + number
        begin = cut
    return shard


def shard_by_bytes(documents: DataFrame, shards: int = 8, buckets: int = BUCKETS) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are nearly equal and equal texts stay together.

    Returns doc_id, size (UTF-8 bytes and 1), text_crc32, shard and slot, the
    row's gapless place in its shard. A null text counts as an
    empty one. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(buckets)).cast("int").alias("bucket"),
    ).checkpoint()
    totals = sized.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("bucket").toPandas()  # at most `buckets` rows
    totals["shard"] = cut_groups(totals["bytes"].to_numpy(), shards)
    totals["first_slot"] = totals.groupby("shard")["n"].cumsum() - totals["n"]
    totals["cells"] = -(-totals["n"] // CELL_ROWS)
    plan = spark.createDataFrame(totals[["bucket", "shard", "first_slot", "cells"]].astype("int64"), "bucket long, shard long, first_slot long, cells long")
    # At most `buckets` rows of four numbers, so every task can hold them.
    placed = sized.join(F.broadcast(plan), "bucket").withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    # Only the cells of buckets that are split need their counts before them.
    split = placed.where("cells > 1").groupBy("bucket", "cell").agg(F.count("*").alias("n"))
    before = split.select("bucket", "cell", (F.sum("n").over(Window.partitionBy("bucket").orderBy("cell")) - F.col("n")).alias("before"))
    row = F.row_number().over(Window.partitionBy("bucket", "cell").orderBy("doc_id")) - 1
    return (
        placed.join(before, ["bucket", "cell"], "left")
        .withColumn("slot", (F.col("first_slot") + F.coalesce("before", F.lit(0)) + row).cast("long"))
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )
