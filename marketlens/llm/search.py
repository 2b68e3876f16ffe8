"""Ranked lexical search turned around: documents stream through an index of the queries.

The queries (items) are few and their terms are known, so an inverted index over
the items' terms goes to every task. One pass keeps of each document only the
terms that some item asks for, and their counts. A second pass over that small
table scores documents and keeps a bounded list of the best for each item; the
lists of all tasks are merged at the end. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written_table
from marketlens.llm.text import text_blocks, word_hashes

#: Items whose terms form one index. More items are answered index by index, each over all documents.
INDEX_TERMS = 2_000_000
#: Scores that are added up at once.
BATCH_SCORES = 2_000_000
#: Every ASCII character but letters and digits parts terms.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
#: Stands for a document without an id, behind all others among equal scores.
_NO_ID = 2**63 - 1


class ItemIndex:
    """Items by term: for each term hash, which items ask for it and how often."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        self.item_ids = [item_id for item_id, _ in items]
        counted = [np.unique(terms, return_counts=True) for _, terms in items]
        terms = np.concatenate([np.empty(0, np.uint64), *(found for found, _ in counted)])
        self.terms, numbers = np.unique(terms, return_inverse=True)
        order = np.argsort(numbers, kind="stable")
        self.items = np.repeat(np.arange(len(items)), [len(found) for found, _ in counted])[order]
        self.repeats = np.concatenate([np.empty(0, np.int64), *(counts for _, counts in counted)])[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(numbers, minlength=len(self.terms)))))


def _item_indexes(items: DataFrame, index_terms: int) -> Iterator[ItemIndex]:
    """Indexes of bounded size over all items, in order of item_id. Rows that share an id are one item."""
    kept: list[tuple[int | None, np.ndarray]] = []
    held = 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        terms = [word_hashes(data, offsets, SEPARATORS)[0] for _, data, offsets in text_blocks(pa.array([row.text], pa.string()))]
        if kept and kept[-1][0] == row.item_id:
            kept[-1] = (row.item_id, np.concatenate((kept[-1][1], *terms)))
        else:
            if held > index_terms:
                yield ItemIndex(kept)
                kept, held = [], 0
            kept.append((row.item_id, np.concatenate(terms)))
        held += sum(map(len, terms))
    if kept:
        yield ItemIndex(kept)


def _term_counts(documents: DataFrame, index: ItemIndex) -> DataFrame:
    """Of each document with a term: doc_id, its number of terms, and those of the index with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets, SEPARATORS)
                lengths = np.diff(bounds)
                found, numbers = np.unique(hashes, return_inverse=True)  # few distinct terms, so few searches in the index
                places = np.searchsorted(index.terms, found)
                places[places == len(index.terms)] = 0
                asked = np.where(index.terms[places] == found, places, -1)[numbers] if len(index.terms) else np.full(len(hashes), -1)
                rows = np.repeat(np.arange(len(lengths)), lengths)[asked >= 0]
                pairs, counts = np.unique(rows * max(len(index.terms), 1) + asked[asked >= 0], return_counts=True)
                rows, terms = np.divmod(pairs, max(len(index.terms), 1))
                cuts = np.searchsorted(rows, np.arange(len(lengths) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32))) for values in (terms, counts)]
                doc_ids = batch.column(0).slice(first, len(lengths))
                every = pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths), *lists], names=["doc_id", "n_terms", "terms", "counts"])
                yield every.filter(pa.array(lengths > 0))

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _holding(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    holding = np.zeros(n_terms, np.int64)
    # At most one row for each term of the index reaches this process.
    for row in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        holding[row.term] = row.n
    return holding


class _BestLists:
    """For each item the ``k`` best (score, doc_id) so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.items, self.scores, self.doc_ids = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(n_items, np.int64)  # scores below this cannot enter

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take a matrix of scores, one row for each document and one column for each item."""
        rows, items = np.nonzero(scores >= self.least)
        items = np.concatenate((self.items, items))
        scores = np.concatenate((self.scores, scores[rows, items[len(self.items) :]]))
        doc_ids = np.concatenate((self.doc_ids, doc_ids[rows]))
        order = np.lexsort((doc_ids, -scores, items))
        first = np.searchsorted(items[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - first[items[order]]
        kept = order[rank < self.k]
        self.items, self.scores, self.doc_ids = items[kept], scores[kept], doc_ids[kept]
        last = order[rank == self.k - 1]
        self.least[items[last]] = scores[last]


def _best_of_tasks(counted: DataFrame, index: ItemIndex, weights: np.ndarray, n_documents: int, all_terms: int, k: int) -> DataFrame:
    """The best documents of every task for each item: number of the item, doc_id, score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = len(index.item_ids)
        best = _BestLists(n_items, k)
        postings = np.diff(index.starts)
        rows_at_once = max(1, BATCH_SCORES // max(n_items, 1))
        for whole in batches:
            for first in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(first, rows_at_once)
                n_terms = batch.column(1).to_numpy()
                length = 100 - 25 + (25 * n_terms * n_documents) // all_terms
                rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))
                terms, counts = (batch.column(place).flatten().to_numpy().astype(np.int64) for place in (2, 3))
                gains = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * length[rows]))
                scores = np.zeros(batch.num_rows * n_items, np.int64)
                ends = np.cumsum(postings[terms])
                done = 0
                while done < len(terms):  # a bounded number of postings at a time
                    until = max(int(np.searchsorted(ends, (ends[done - 1] if done else 0) + BATCH_SCORES, "right")), done + 1)
                    some = slice(done, until)
                    sizes = postings[terms[some]]
                    close = np.cumsum(sizes)
                    places = np.repeat(index.starts[terms[some]] - close + sizes, sizes) + np.arange(close[-1])
                    np.add.at(scores, np.repeat(rows[some] * n_items, sizes) + index.items[places], np.repeat(gains[some], sizes) * index.repeats[places])
                    done = until
                best.add(scores.reshape(-1, n_items), batch.column(0).fill_null(_NO_ID).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(best.items), pa.array(best.doc_ids, mask=best.doc_ids == _NO_ID), pa.array(best.scores)], names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(items: DataFrame, documents: DataFrame, k: int = 20, index_terms: int = INDEX_TERMS) -> DataFrame:
    """The ``k`` documents that answer each item best: item_id, rank, doc_id, score.

    ``items`` has item_id and text, ``documents`` doc_id and text; further
    columns are ignored. A term is a run of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z in lower case. A document scores for each
    term of the item, repeats included, the term's weight (rarer terms weigh more)
    times a count that saturates and is damped in long documents; scores are whole
    numbers. Only scores above 0 count; equal scores go by doc_id.

    Items that share an id are one item with all their terms. Items without a term
    and null or empty documents find nothing. Each row of ``documents`` is ranked
    for itself, even where ids repeat; a null id comes last among equal scores.
    """
    spark = documents.sparkSession
    found = []
    for index in _item_indexes(items, index_terms):
        counted = written_table(_term_counts(documents, index))
        n_documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        # math.log, as NumPy's own may differ in the last bit from one processor to the next.
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in _holding(counted, len(index.terms)).tolist()], np.int64)
        best = _best_of_tasks(counted, index, weights, n_documents, max(all_terms, 1), k)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(index.item_ids)), "item long, item_id long")
        found.append(written_table(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
