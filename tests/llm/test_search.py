"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from marketlens.llm.search import ranked_documents
from tests.llm.conftest import corpus_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def plain_search(items, documents, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    every = sum(counts.total() for _, counts in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            length = 75 + 25 * counts.total() * len(counted) // every
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return found


@pytest.mark.parametrize("index_terms", [2_000_000, 10])
def test_ranks_equal_those_of_a_plain_search(spark, corpus, index_terms):
    texts = [text for _, text in corpus_rows()]
    items = [(1, "the very SAME text"), (2, None), (3, "??"), (5, texts[12]), (8, "é É ß word word words"), (9, texts[10]), (None, "two words"), (2**60 + 1, texts[-70])]
    found = ranked_documents(spark.createDataFrame(items, "item_id long, text string"), corpus, 7, index_terms).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_search(items, corpus_rows(), 7), key=str)


def test_repeated_and_missing_ids_and_empty_tables(spark, no_documents):
    documents = [(4, "red fox"), (4, "red fox"), (None, "red fox"), (7, "red"), (9, "blue"), (10, ""), (11, None)]
    items = spark.createDataFrame([(1, "red"), (1, "fox")], "item_id long, text string")
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    assert [tuple(row) for row in ranked_documents(items, frame).orderBy("rank").collect()] == plain_search([(1, "red fox")], documents, 20)
    assert ranked_documents(items, no_documents).count() == 0
    assert ranked_documents(items.limit(0), frame).count() == 0
