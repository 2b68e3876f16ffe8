"""Fingerprint estimates against exact shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.fingerprints import SIZE, containment, decode, distinct_count, encode, fingerprint_texts, likeness, merge, resemblance, sketch
from marketlens.llm.text import column_shingles
from tests.llm.conftest import corpus_rows


def test_estimates():
    draw = np.random.default_rng(4).integers(0, 1 << 63, 30_000, dtype=np.uint64) * np.uint64(2)
    a, b = np.unique(draw[:20_000]), np.unique(draw[10_000:])
    assert resemblance(sketch(a), sketch(b)) == pytest.approx(1 / 3, abs=0.13)
    assert containment(sketch(a), sketch(b)) == pytest.approx(1 / 2, abs=0.2)
    assert distinct_count(sketch(a)) == pytest.approx(20_000, rel=0.3)
    assert (merge(sketch(a), sketch(b)) == sketch(np.unique(draw))).all()
    assert (decode(encode(sketch(a))) == sketch(a)).all() and distinct_count(sketch(a[: SIZE // 2])) == SIZE // 2


def test_shingles_are_equal_exactly_where_the_words_are():
    words = [["a", "b", "c", "d", "e", "f"], ["A", "b\t", "c", "d", "e"], ["b", "c", "d", "e", "f"], ["ab", "c", "d", "e", "f"], ["a"], ["b"], ["a", "a"], []]
    sets = [set(found.tolist()) for found in column_shingles(pa.array([" ".join(w) for w in words]))]
    assert [len(s) for s in sets] == [2, 1, 1, 1, 1, 1, 1, 0]
    assert sets[0] == sets[1] | sets[2]
    assert len(set().union(*sets[3:])) == 4 and not sets[0] & set().union(*sets[3:])


def test_fingerprints_of_documents(corpus, no_documents):
    marked = fingerprint_texts(corpus.withColumnRenamed("size", "text_2"), {"text": "fingerprint", "text_2": "other"})
    found = {row.doc_id: row for row in marked.withColumn("near", likeness("fingerprint", "other")).collect()}
    rows = corpus_rows()
    exact = dict(zip([i for i, _ in rows], column_shingles(pa.array([text for _, text in rows])), strict=True))
    for doc_id, shingles in exact.items():
        assert found[doc_id].fingerprint == encode(sketch(shingles))
        assert 0 <= found[doc_id].near <= 1
    assert fingerprint_texts(no_documents, {"text": "fingerprint"}).count() == 0
