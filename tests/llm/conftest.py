"""Rows for the corpus operations, odd ones included; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, node string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(words)]


def corpus_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    base = sentence(rng, 300)
    texts: list[str | None] = [None, "", "  \n\t ", "word", "Two words", "two WORDS", "a b c d", "a b c d e", "é É ß 日本語 ok", "1234 !!", " ".join(sentence(rng, 30_000))]
    for edits in range(0, 60, 3):  # near copies with ever more changes
        changed = list(base)
        for place in rng.sample(range(len(base)), edits):
            changed[place] = "changed" + str(place)
        texts += [" ".join(changed)] * (1 + edits % 2)
    passage = sentence(rng, 60)
    texts += [" ".join(sentence(rng, 80) + passage + sentence(rng, 80)) for _ in range(30)]
    texts += [" ".join(sentence(rng, rng.randint(1, 90))).title() + "." for _ in range(80)]
    texts += ["the very same text, many times over"] * 60
    return [(3 * place + 1, text) for place, text in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with columns whose names the operations use for themselves."""
    rows = [(i, text, None, [None, "web", "books", "ü"][i % 4] if i % 5 else "web", None, "x", "y", "z") for i, text in corpus_rows()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
