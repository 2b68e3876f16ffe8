"""Shard cuts against every possible cut, and the placed rows."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import sharding
from tests.llm.conftest import corpus_rows


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8), st.integers(1, 4))
def test_smallest_capacity_equals_the_best_of_all_cuts(sizes, shards):
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cut, len(sizes)))) for cut in cuts)
    assert sharding.smallest_capacity(np.array(sizes), shards) == best
    assert np.bincount(sharding.cut_groups(np.array(sizes), shards), sizes).max() <= best


def test_even_groups_fill_all_shards_evenly():
    sizes = np.random.default_rng(2).integers(1, 50, 10_000)
    filled = np.bincount(sharding.cut_groups(sizes, 8), sizes, minlength=8)
    assert filled.max() - filled.min() <= sizes.max()


def test_a_group_above_an_even_share_stands_alone():
    sizes = np.array([5] * 100 + [900] + [5] * 100)
    assert sorted(np.bincount(sharding.cut_groups(sizes, 5), sizes)) == [250, 250, 250, 250, 900]


def test_placed_documents(corpus, no_documents, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 7)  # the repeated text then spans several cells
    frame = sharding.shard_by_bytes(corpus, 4).toPandas()
    texts = dict(corpus_rows())
    assert len(frame) == len(texts)
    for _, shard in frame.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    for row in frame.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert (frame.groupby(frame.doc_id.map(lambda i: texts[i] or ""))["shard"].nunique() <= 2).all()
    assert frame[frame.doc_id.map(lambda i: bool(texts[i]))].groupby(frame.doc_id.map(texts))["shard"].nunique().max() == 1
    assert sharding.shard_by_bytes(no_documents).count() == 0


def test_missing_and_empty_texts_share_a_shard(spark):
    rows = [(i, None if i % 2 else "") for i in range(20)] + [(i, f"text {i}") for i in range(20, 200)]
    shards = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert shards.where("doc_id < 20").select("shard").distinct().count() == 1
