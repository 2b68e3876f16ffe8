"""Source targets against plain redistribution, and the words taken against their targets."""

from __future__ import annotations

import re

import pytest

from marketlens.llm.mixing import mix_slots, mix_sources, mixed_documents, source_targets


def by_redistribution(sizes: dict, share: float = 1.5, most: int = 2) -> dict:
    """Share by weight, stop at the limit and share the excess again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {source: (3, 1, 2)[place % 3] for place, source in enumerate(order)}
    left, target, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= weight[s] * level}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 30, "é": 0}, {"a": 5}, {None: 7, "b": 7}, {chr(65 + i): (i * 37) % 11 * 100 for i in range(26)}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {row.source: row.target for row in source_targets(frame).collect()} == pytest.approx(by_redistribution(sizes))


@pytest.mark.parametrize("block_words", [7, 512])
def test_taken_words_meet_every_target(corpus, block_words):
    frame = mix_sources(corpus, block_words).toPandas()
    again = mix_sources(corpus.repartition(3), block_words).toPandas()
    assert frame.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert len(frame) == corpus.count()
    assert (frame.taken <= 2 * frame["size"]).all()
    by_source = {row.source: row.asDict() for row in source_targets(corpus.join(mix_sources(corpus).drop("target", "source_size").withColumnRenamed("size", "words"), "doc_id").groupBy("source").agg({"words": "sum"}).withColumnRenamed("sum(words)", "source_size")).collect()}
    sources = {row.doc_id: row.source for row in corpus.collect()}
    for source, part in frame.groupby(frame.doc_id.map(lambda i: sources[i] or "")):
        wanted = by_source[source or None]["target"]
        assert part["taken"].sum() == pytest.approx(wanted, abs=1)
        assert part["target"].iloc[0] == pytest.approx(wanted)


def test_slots_take_each_block_once_a_turn(spark):
    targets = source_targets(spark.createDataFrame([("a", 100_003), ("b", 900), ("c", 5)], "source string, source_size long"))
    slots = mix_slots(targets, 10).toPandas()
    assert not slots.duplicated(["number", "turn", "block"]).any()
    assert not slots.duplicated(["shard", "place"]).any()
    assert slots["words"].between(1, 10).all()


def test_shards_draw_their_sources(spark):
    targets = source_targets(spark.createDataFrame([("a", 1_000_003), ("b", 400_000), ("c", 500_000)], "source string, source_size long"))
    counts = mix_slots(targets, 10).toPandas().groupby(["number", "shard"]).size().unstack()
    assert counts.shape == (3, -(-counts.to_numpy().sum() // 4096))
    for _, drawn in counts.iterrows():  # chi-squared: about one for each shard, were they drawn at random
        spread = ((drawn - drawn.mean()) ** 2 / drawn.mean()).sum() / (len(drawn) - 1)
        assert 0.4 < spread < 1.9


def test_rows_with_repeated_and_missing_ids_count_for_themselves(spark):
    rows = [(1, "web", "one two three four")] * 2 + [(1, "web", "five six"), (None, "web", "seven eight nine"), (None, "books", None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), 2).collect()
    assert sorted(row["size"] for row in found) == [0, 2, 3, 4, 4]
    assert all(row["size"] <= row.taken <= 2 * row["size"] for row in found)
    assert sum(row.taken for row in found) == round(13 * 1.5)


def test_mixed_texts_hold_the_words_taken(corpus, no_documents):
    taken = {row.doc_id: row.taken for row in mix_sources(corpus).collect()}
    texts = mixed_documents(corpus)
    assert texts.columns == corpus.columns
    words: dict[int, int] = {}
    for row in texts.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
        assert row.n_chars == len(row.text)
    assert words == {doc_id: n for doc_id, n in taken.items() if n}
    assert mix_sources(no_documents).count() == 0 and mixed_documents(no_documents).count() == 0


def test_mixed_texts_are_unbroken_passages(corpus):
    whole = {row.doc_id: row.text for row in corpus.collect()}
    twice = {row.doc_id for row in mix_sources(corpus, 7).collect() if row["size"] and row.taken == 2 * row["size"]}
    found: dict[int, list[str]] = {}
    for row in mixed_documents(corpus, 7).collect():
        assert row.text in whole[row.doc_id]
        found.setdefault(row.doc_id, []).append(row.text)
    assert max(map(len, found.values())) > 2
    assert twice and all(found[doc_id] == [whole[doc_id]] * 2 for doc_id in twice)
