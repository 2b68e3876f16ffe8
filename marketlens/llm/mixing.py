"""Mixing sources to target weights, in DataFrame operations alone.

Each source is one stream of words, packed into blocks of a fixed length. The
mix is a sequence of slots of one block each. Every slot draws its output shard,
so the slots of a source spread over the shards in multinomial counts, while
their sum meets the source's target. A permutation for each source and pass maps
its slots to block indexes, and the blocks are joined by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_WORDS = 512
#: Slots of an output shard on average.
SLOTS_PER_SHARD = 4096
#: Documents of a source that get their places in its stream from one task.
CELL_DOCUMENTS = 2_000
#: Relative weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: A table of sources of up to so many rows is sent to every task; a longer one is joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: A prime above any number of blocks of one source, so multiples of it permute the block indexes.
_PRIME = 2_147_483_647

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The words that the mix should take of each source: adds number (from 0) and target.

    ``sizes`` has source (may be null) and source_size, one row per source.
    Together the targets are ``share`` times all words. No target exceeds
    ``most`` times its source; what is above goes to the others by weight.
    """
    ordered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(ordered, F.lit(len(weights))) + 1).cast("int"))
    # From the source that is full first: the level at which the rest would share what is left.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    behind = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumns({"number": ordered, "weight": weight})
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(behind))
        .withColumn("open", F.col("limit") > F.col("weight") * F.col("level"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("open"), F.col("weight") * F.col("level")).otherwise(F.col("limit")).cast("double"))
        .drop("weight", "limit", "level", "open")
    )


def _permuted(index: Column, count: Column, *key: Column | str) -> Column:
    """A permutation of 0 to count - 1 that depends on ``key``."""
    return F.pmod(index * F.lit(_PRIME) + F.pmod(F.xxhash64(*key), count), count)


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The plan of the mix: number (of the source), turn, block, words, shard and place, one row per slot.

    Slots of a shard come in order of ``place``, a random number.

    A turn is one pass over a source and takes each block once at most. Its full
    blocks come in permuted order, then the source's last block, which may be
    short. The last turn stops at the target, to the word.
    """
    goal, rest = F.round("target").cast("long"), F.col("goal") - F.col("turns") * F.col("source_size")
    planned = targets.where("source_size > 0").withColumn("goal", goal).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    planned = planned.withColumn("turns", F.floor(F.col("goal") / F.col("source_size"))).withColumn("rest", rest)
    planned = planned.withColumn("slots", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words)).where("slots > 0")
    planned = planned.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SLOTS_PER_SHARD))
    # One row for each run of slots, then one for each slot, so that no task makes all slots of a large source.
    run = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_SHARD)))
    slot = F.explode(F.sequence(F.col("run") * SLOTS_PER_SHARD, F.least(F.col("slots"), (F.col("run") + 1) * SLOTS_PER_SHARD) - 1))
    each = planned.withColumn("run", run).repartition("number", "run").withColumn("slot", slot)
    each = each.withColumns({"turn": F.floor(F.col("slot") / F.col("blocks")), "index": F.pmod("slot", "blocks"), "full": F.col("blocks") - 1})
    block = F.when(F.col("index") < F.col("full"), _permuted(F.col("index"), F.greatest("full", F.lit(1)), "number", "turn")).otherwise(F.col("full"))
    until = F.when(F.col("turn") < F.col("turns"), F.col("source_size")).otherwise(F.col("rest"))
    words = F.least(F.lit(block_words).cast("long"), until - F.col("index") * block_words)
    shard = F.pmod(F.xxhash64("number", "slot", F.lit("shard")), "shards")
    return each.select("number", "turn", block.alias("block"), words.alias("words"), shard.alias("shard"), F.xxhash64("number", "slot", F.lit("place")).alias("place"))


def _placed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document with its size and its start in the stream of its source, and the targets of the sources."""
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.monotonically_increasing_id().alias("row")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / CELL_DOCUMENTS).alias("cells"))
    targets = source_targets(sources).checkpoint()
    known = targets.withColumnRenamed("source", "_source")
    known = F.broadcast(known) if targets.count() <= BROADCAST_SOURCES else known
    dealt = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    cells = dealt.groupBy("number", "cell").agg(F.sum("size").alias("words"))
    before = cells.select("number", "cell", (F.sum("words").over(Window.partitionBy("number").orderBy("cell")) - F.col("words")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("number", "cell").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = dealt.withColumn("within", within).join(before, ["number", "cell"]).withColumn("start", F.col("before") + F.col("within"))
    return placed.select("row", "doc_id", "number", "size", "source_size", "target", "start"), targets


def _takes(placed: DataFrame, targets: DataFrame, block_words: int, key: str) -> DataFrame:
    """The word ranges that slots take of documents: ``key`` (row or doc_id), turn, begin, words."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").select(key, "number", "size", "start", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    # The slots grow with the corpus, which their plan's estimate does not show: never broadcast them.
    joined = pieces.join(mix_slots(targets, block_words).hint("merge"), ["number", "block"])
    return joined.select(key, "turn", (begin - F.col("start")).alias("begin"), (end - begin).alias("words")).where("words > 0")


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of every document (doc_id, source, text).

    Returns doc_id, size, source_size, target (its source's) and taken, which
    counts repeats. Taken words add up to each source's target, and no document
    gives more than twice its size. Null and empty texts have no words. Each row
    counts for itself, even where ids repeat or are null. Results depend on the
    rows alone, not on their order or partitions.
    """
    placed, targets = _placed(documents)
    placed = placed.checkpoint()
    taken = _takes(placed, targets, block_words, "row").groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The texts of the mix, in the columns of ``documents``.

    A turn that takes a whole document returns it as it stands. Of others it
    returns each unbroken run of taken words as a row of its own, so that no text
    joins words across a gap. ``n_chars`` follows the text. Documents without
    words are left out, as there is nothing to take. Texts are found by doc_id, so
    ids must be unique and not null.
    """
    placed, targets = _placed(documents)
    ranges = _takes(placed, targets, block_words, "doc_id").groupBy("doc_id", "turn").agg(F.sum("words").alias("_taken"), F.array_sort(F.collect_list(F.struct("begin", (F.col("begin") + F.col("words")).alias("end")))).alias("_ranges"))
    # A run starts at a range that does not begin where the one before ends, and ends before the next start.
    starts = F.filter("_ranges", lambda r, i: F.coalesce(r["begin"] > F.get("_ranges", i - 1)["end"], F.lit(True)))
    ends = F.filter("_ranges", lambda r, i: F.coalesce(r["end"] < F.get("_ranges", i + 1)["begin"], F.lit(True)))
    runs = ranges.select("doc_id", "_taken", F.zip_with(starts, ends, lambda a, b: F.struct(a["begin"].alias("begin"), b["end"].alias("end"))).alias("_runs"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("_runs", lambda r: F.array_join(F.slice(F.col("_words"), (r["begin"] + 1).cast("int"), (r["end"] - r["begin"]).cast("int")), ""))
    joined = documents.join(runs, "doc_id")
    partial = F.col("_taken") < F.regexp_count("text", F.lit(WORD))
    joined = joined.withColumn("_words", F.when(partial, words)).withColumn("text", F.explode(F.when(F.col("_words").isNull(), F.array("text")).otherwise(cut)))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return joined.select(*documents.columns)
