"""Exact similarity join on word shingles, and the groups of near duplicates it links.

All shingles have one global order, and the order is cut into fragments whose
partial overlaps are counted apart and summed. The first half of the order is
counted for all documents: it tells which of them share enough to be similar to
any other. What many documents hold comes last in the order, so shared passages
bring no candidates.

Documents with equal shingle sets are one node, named by a hash of the set. Each
node is first compared with one partner, which joins most groups of copies at a
cost in proportion to their size. Nodes that may still be similar to one of
another component meet in cells of bounded size. A cell counts the overlaps of
whole sets, fragment by fragment, and returns only the links that join its
nodes, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import written_table
from marketlens.llm.text import column_shingles

#: Shingles that this many documents of a stretch of the input share count as common.
COMMON_IN_STRETCH = 3
STRETCH_SHINGLES = 4_000_000
#: At most so many common shingles, the most frequent ones, go last (8 bytes each). Any choice gives the same links.
COMMON_LIMIT = 1_000_000
#: Node ids up to this number are sent to all tasks (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 500_000
#: The end of the fragments that are counted for all documents: half of the 64-bit hashes.
FIRST_PART = np.uint64(1 << 63)
#: Nodes and shingles of a block; a cell has two blocks at most. A larger set is in a block by itself or with few others.
CELL_NODES = 1000
CELL_SHINGLES = 250_000
#: Distinct shingles of a cell whose overlaps are counted at once.
FRAGMENT = 2048


def _node(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "big", signed=True) if len(found) else 0


def _profile(documents: DataFrame) -> DataFrame:
    """Rows of two kinds: doc_id, node and n of each document; shingle and n for those common in a stretch of input."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def common() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *gathered]), return_counts=True)
            often = counts >= max(COMMON_IN_STRETCH, len(gathered) / 2000)
            nothing = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays([nothing, nothing, pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=names)

        for batch in batches:
            sets = list(column_shingles(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_node(found) for found in sets], pa.int64()), pa.nulls(len(sets), pa.int64()), pa.array([len(found) for found in sets], pa.int64())], names=names
            )
            for found in sets:
                gathered.append(found)
            if sum(map(len, gathered)) > STRETCH_SHINGLES:
                yield common()
                gathered = []
        yield common()

    names = ["doc_id", "node", "shingle", "n"]
    return documents.select("doc_id", "text").mapInArrow(profiled, "doc_id long, node long, shingle long, n long")


def _prefixes(documents: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """The shingles of each document up to FIRST_PART, or more where a similar one may share only later ones.

    Returns shingle, node and extent, which holds n and the number of shingles behind FIRST_PART.
    """

    def prefixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, nodes, sizes = [], [], []
            for found in column_shingles(batch.column(0)):
                n = len(found)
                if not n:
                    continue
                nodes.append(_node(found))
                early = found
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
                    early = found[~late]
                    found = np.concatenate((early, found[late]))
                first = int(np.searchsorted(early, FIRST_PART))
                parts.append(found[: max(first, n - -(-percent * n // 100) + 1)])
                sizes.append((n << 32) + n - first)
            lengths = [len(part) for part in parts]
            flat = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat), pa.array(np.repeat(np.array(nodes, np.int64), lengths)), pa.array(np.repeat(np.array(sizes, np.int64), lengths))], names=["shingle", "node", "extent"]
            )

    return documents.select("text").mapInArrow(prefixed, "shingle long, node long, extent long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Regroup batches that are sorted by their first column so that none of its values spans two of them."""
    kept: list[np.ndarray] | None = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if not len(columns[0]):
            continue
        if kept is not None:
            columns = [np.concatenate(pair) for pair in zip(kept, columns, strict=True)]
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut:
            yield tuple(column[:cut] for column in columns)
        kept = [column[cut:] for column in columns]
    if kept is not None:
        yield tuple(kept)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose shingle more than one node has, once each."""
    for shingle, node, extent in _whole_groups(batches):
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])))
        shingle, node, extent = shingle[new], node[new], extent[new]
        same = shingle[1:] == shingle[:-1]
        more = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        yield pa.RecordBatch.from_arrays([pa.array(shingle[more]), pa.array(node[more]), pa.array(extent[more])], names=["shingle", "node", "extent"])


def _least_shared(percent: int) -> Column:
    """How many shingles of the fragments counted a node must share with any node that is similar enough."""
    n, behind = F.shiftright("extent", 32), F.col("extent").bitwiseAND(0xFFFFFFFF)
    return F.greatest(F.ceil(n * percent / 100) - behind, F.lit(1))


def _first_partners(members: DataFrame) -> DataFrame:
    """For each node the one that shares the most with it among the first nodes of its shingles: a, b."""
    first = members.groupBy("shingle").agg(F.min("node").alias("first"))
    partial = members.join(first, "shingle").where("node != first").groupBy("node", "first").agg(F.count("*").alias("shared"))
    return written_table(partial.groupBy("node").agg(F.max_by("first", F.struct("shared", "first")).alias("a")).select("a", F.col("node").alias("b")))


def _cells(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Bounded cells of nodes such that any two similar nodes of different components meet in one: cell, node.

    Shingles with the same first node form a fragment. A node's partial overlaps
    with its fragments are summed from the last fragment on; where the sum is too
    small for a similar node, the fragments behind are left out. A large fragment
    is cut into blocks, and each two blocks are a cell.
    """
    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ends = labelled.groupBy("shingle").agg(F.min("node").alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    partial = members.join(ends.where("low != high"), "shingle").groupBy("node", "first", "extent").agg(F.count("*").alias("shared"))
    behind = F.sum("shared").over(Window.partitionBy("node").orderBy(F.desc("first")))
    kept = written_table(partial.withColumn("behind", behind).where(F.col("behind") >= _least_shared(percent)).select("first", "node", "extent"))
    blocks = F.ceil(F.greatest(F.count("*") / CELL_NODES, F.sum(F.shiftright("extent", 32)) / CELL_SHINGLES))
    sizes = kept.groupBy("first").agg(F.count("*").alias("nodes"), blocks.alias("blocks")).where("nodes > 1")
    own = F.pmod(F.xxhash64("node"), "blocks")
    spread = kept.join(sizes, "first").select("first", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return written_table(spread.select(F.struct("first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("cell"), "node"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, summed over fragments of their common order."""
    lengths = [len(found) for found in sets]
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    same = shingle[1:] == shingle[:-1]
    more = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    shingle, owner = shingle[more], owner[more]
    place = np.cumsum(np.concatenate(([False], shingle[1:] != shingle[:-1]))) if len(shingle) else np.empty(0, np.int64)
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT):
        low, high = np.searchsorted(place, (begin, begin + FRAGMENT))
        holds = np.zeros((len(sets), int(place[high - 1]) + 1 - begin), np.float32)
        holds[owner[low:high], place[low:high] - begin] = 1
        total += holds @ holds.T
    return total


def _joined(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links enough to join all that a symmetric matrix of similar pairs connects."""
    open_ = np.ones(len(similar), bool)
    for start in range(len(similar)):
        if not open_[start]:
            continue
        open_[start] = False
        waiting = [start]
        while waiting:
            one = waiting.pop()
            found = np.flatnonzero(similar[one] & open_)
            open_[found] = False
            waiting.extend(found.tolist())
            yield from ((one, other) for other in found.tolist())


def _cell_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar nodes of each cell."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                ids = members.values.field("node").to_numpy()
                found = [np.frombuffer(value.as_buffer(), np.uint64) for value in members.values.field("shingles")]
                sizes = np.array([len(one) for one in found])
                similar = (100 + percent) * _overlaps(found).astype(np.int64) >= percent * (sizes[:, None] + sizes)
                links.extend((ids[one], ids[other]) for one, other in _joined(similar))
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    gathered = cells.join(sets, "node").groupBy("cell").agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
    return gathered.select("members").mapInArrow(linked, "a long, b long").checkpoint()


def _sets(documents: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the wanted nodes: node, shingles."""
    ids = nodes.join(wanted.distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(column_shingles(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([_node(found) for found in sets], pa.int64()), pa.array([found.tobytes() for found in sets], pa.binary())], names=["node", "shingles"])

    found = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text").mapInArrow(whole, "node long, shingles binary")
    return written_table(found.join(wanted.distinct(), "node", "left_semi").dropDuplicates(["node"]))


def _links(documents: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough, by the overlap of their whole sets."""
    sets = _sets(documents, nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate((np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64))))
                alike.append((100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles")) for name in ("a", "b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_shingles", "b_shingles").mapInArrow(similar, "a long, b long").checkpoint()


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of at least ``percent`` hundredths.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach from the document, itself included. Words part at ASCII white space and
    ASCII case is ignored; fewer than five words are one shingle. Null texts and
    texts without a word have no shingles and link with nothing.
    """
    profile = written_table(_profile(documents))
    nodes = profile.where("shingle is null").select("doc_id", "node", "n")
    often = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_LIMIT)
    common = np.sort(often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))
    prefixes = _prefixes(documents, common, percent).repartition("shingle").sortWithinPartitions("shingle", "node")
    members = written_table(prefixes.mapInArrow(_shared, "shingle long, node long, extent long"))

    own = members.groupBy("node", "extent").agg(F.count("*").alias("own")).where(F.col("own") >= _least_shared(percent))
    members = written_table(members.join(own.select("node"), "node", "left_semi"))

    links = _links(documents, nodes, _first_partners(members), percent)
    cells = _cells(members, connected_components(links), percent)
    links = links.union(_cell_links(cells, _sets(documents, nodes, cells.select("node")), percent))
    labels = connected_components(links)

    labelled = nodes.where("n > 0").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Written first, so that Spark can split the documents of a large component in the join.
    smallest = written_table(labelled.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return (
        labelled.join(smallest, "component")
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
        .union(nodes.where("n = 0").select("doc_id", "n", "doc_id"))
    )
