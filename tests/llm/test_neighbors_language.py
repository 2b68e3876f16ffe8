"""Neighbour recall against brute force, and language accuracy on held-out documents."""

from __future__ import annotations

import math

import numpy as np

from marketlens.llm.language import fit_language_model, predict_language
from marketlens.llm.neighbors import grow_forest, leaves_of, nearest_neighbors, search_forest, visits_needed
from marketlens.llm.queries import held_out


def test_recall_and_scores(spark):
    vectors = np.random.default_rng(6).standard_normal((6000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbors(frame, frame.where("vec_id % 50 = 0"), leaf_rows=64).toPandas()
    unit = np.array([row.embedding for row in frame.orderBy("vec_id").collect()])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(part.vec_id))
        part = part.sort_values("rank")
        assert part["rank"].tolist() == [1, 2, 3, 4, 5] and (np.diff(part.score) <= 0).all()
        np.testing.assert_allclose(part.score, scores[part.vec_id], atol=1e-12)
    assert hits >= 0.9 * 5 * 120


def test_equal_and_unusable_vectors(spark):
    rows = [(i, [1.0, 1.0]) for i in range(20)] + [(30, [0.0, 0.0]), (31, None), (32, [1.0, None]), (33, [math.nan, 1.0]), (34, [math.inf, 0.0]), (35, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbors(frame, frame.where("vec_id in (0, 7, 30, 31, 32, 33, 34, 35)")).orderBy("query_id", "rank").toPandas()
    assert found.groupby("query_id")["vec_id"].agg(list).to_dict() == {0: [1, 2, 3, 4, 5], 7: [0, 1, 2, 3, 4], 35: [0, 1, 2, 3, 4]}
    few = nearest_neighbors(frame.where("vec_id >= 19"), frame.where("vec_id = 35")).collect()
    assert [(row.vec_id, row.rank) for row in few] == [(19, 1)]
    assert nearest_neighbors(frame.limit(0), frame.limit(0)).count() == 0


def test_missing_ids_repeated_ids_and_mixed_lengths(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0, 0.0]), (3, [0.0, 0.0, 1.0]), (3, [0.0, 0.0, 1.0]), ((1 << 60) + 1, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbors(frame, frame.where("vec_id is null or vec_id <= 2")).orderBy("query_id", "rank").collect()
    assert [(row.query_id, row["rank"], row.vec_id, round(row.score, 3)) for row in found] == [
        (1, 1, 2, 1.0), (1, 2, 3, 0.707), (1, 3, (1 << 60) + 1, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.707), (2, 3, (1 << 60) + 1, 0.0)
    ]


def _rows_from_comparisons(plan) -> int:
    """Rows that the comparisons of an executed plan returned."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _rows_from_comparisons(plan.finalPhysicalPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _rows_from_comparisons(plan.plan())
    if plan.nodeName() == "FlatMapCoGroupsInPandas":
        return plan.metrics().apply("pythonNumRowsReceived").value()
    return sum(_rows_from_comparisons(plan.children().apply(i)) for i in range(plan.children().size()))


def test_comparisons_return_few_rows_however_many_leaves_a_query_visits(spark):
    vectors = np.random.default_rng(9).standard_normal((4000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbors(frame, frame.where("vec_id % 100 = 0"), leaf_rows=4)
    assert len(found.collect()) == 5 * 40
    rows = _rows_from_comparisons(found._jdf.queryExecution().executedPlan())
    assert 5 * 40 <= rows <= 40 * 4 * 16 * 6  # queries, trees, branches, and the best rows of each


def test_clusters_need_few_leaves():
    """Neighbours in tight clusters are found at a small part of the comparisons of a full scan."""
    random = np.random.default_rng(3)
    vectors = np.repeat(random.standard_normal((400, 48)), 20, axis=0) + 0.1 * random.standard_normal((8000, 48))
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    forest = grow_forest(unit, 4, 64)
    visits = visits_needed(forest, unit, 5, 0.95)
    leaves = np.stack([leaves_of(forest, tree, unit) for tree in range(4)])
    hits = compared = 0
    for query in range(7, 8000, 100):
        seen = np.zeros((4, 1 << forest.depth), bool)
        seen[tuple(zip(*search_forest(forest, unit[query], visits), strict=True))] = True
        met = seen[np.arange(4)[:, None], leaves]
        hits += met.any(axis=0)[np.argsort(-(unit @ unit[query]))[1:6]].sum()
        compared += met.sum()
    assert hits >= 0.9 * 5 * 80 and compared < 0.2 * 8000 * 80


def test_held_out_accuracy(spark, sf_small):
    texts = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = fit_language_model(texts.where(~held_out()))
    tested = predict_language(texts.where(held_out()), model).toPandas()
    tested = tested[tested.lang.notna()]
    assert (tested.lang == tested.lang_pred).mean() > 0.95
    assert tested.score.between(0, 1).all()


def test_texts_without_letters_and_models_without_rows(corpus, no_documents):
    labelled = corpus.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'aa', 'bb') as lang")
    found = {row.doc_id: row for row in predict_language(corpus, fit_language_model(labelled)).collect()}
    assert [found[i].lang_pred for i in (1, 4, 7, 28)] == ["und"] * 4 and found[10].lang_pred in ("aa", "bb")
    nothing = fit_language_model(no_documents)
    assert {row.lang_pred for row in predict_language(corpus, nothing).select("lang_pred").distinct().collect()} == {"und"}
    assert predict_language(no_documents, nothing).count() == 0
