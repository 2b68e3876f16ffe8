"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import jaccard_join
from marketlens.llm.components import connected_components
from marketlens.llm.jaccard_join import near_duplicate_groups
from tests.llm.conftest import corpus_rows


def shingle_set(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def by_brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(text) for i, text in rows}
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_equal_those_of_all_pairs(corpus):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicate_groups(corpus).collect()}
    assert found == by_brute_force(corpus_rows())


def test_table_documents_equal_all_pairs(spark, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    rows = [(row.doc_id, row.text) for row in documents.select("doc_id", "text").collect()]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicate_groups(documents).collect()}
    assert found == by_brute_force(rows)


def test_groups_hold_when_large_fragments_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_NODES", 3)
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 200)
    # Made-up texts: windows that slide over one row of words, in steps on both sides of the limit.
    starts = list(itertools.accumulate([2, 9, 7, 8, 3, 10, 6, 8, 7, 9, 1, 8, 8, 7, 11, 5] * 3))
    rows = [(i, " ".join(f"w{word}" for word in range(start, start + 60))) for i, start in enumerate(starts)]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == by_brute_force(rows)


def test_overlaps_of_fragments_add_up(monkeypatch):
    monkeypatch.setattr(jaccard_join, "FRAGMENT", 7)
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 90, size)).astype(np.uint64) for size in (1, 30, 60, 60, 80)]
    assert jaccard_join._overlaps(sets)[np.triu_indices(5, 1)].tolist() == [len(np.intersect1d(a, b)) for a, b in itertools.combinations(sets, 2)]


def test_no_documents(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0


def test_components_of_a_long_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (9, 8), (8, 9)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in (7, *range(200, 260))} == {7}
    assert (found[8], found[9]) == (8, 8)
    assert connected_components(spark.createDataFrame([], "a long, b long")).where(F.lit(True)).count() == 0
