"""The stages of the corpus pipeline on small rows with null and repeated ids; all texts are made up."""

from __future__ import annotations

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house and the garden of the town are where they would rather be in the morning number"
GERMAN = "das Haus und der Garten der Stadt sind dort wo sie am Morgen lieber sein wollen Nummer"


def rows():
    made = [(place, f"{text} {place}", lang, "web", 90) for place, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 12)]
    return made + [(None, "they would rather be in the garden of the town", None, "web", 46), (None, None, "en", "web", 0), (3, "12 34 ²", "en", "web", 7), (5, GERMAN, None, None, 87), (5, GERMAN, None, None, 87)]


def test_language_judges_each_row_for_itself(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = sorted(map(tuple, pipeline.known_language(spark, docs, "").collect()), key=str)
    guess = {True: "en", False: "de"}
    wanted = [(i, text, guess["garden of" in text], source, n) for i, text, _, source, n in rows() if text and text[0] != "1"]
    assert found == sorted(wanted, key=str)


def test_one_row_of_each_group_stays(spark):
    texts = ["a b c d e f g h i j k l", "A b c d e f g h i j k l", "one two three four five", "one two three four five", "", None, "other words"]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in zip([None, 7, 2, 2, 4, None, None], texts, strict=True)], SCHEMA)
    found = sorted((row.text or "").lower() for row in pipeline.one_of_each_group(spark, docs, "").collect())
    assert found == ["", "", texts[0], texts[2], texts[6]]


def test_mix_takes_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one two three", None, "web", 13), (None, "four five six", None, "web", 13), (1, "seven", None, "books", 5)], SCHEMA)
    found = pipeline.mixed_sources(spark, docs, "").collect()
    assert {"one", "four", "seven"} <= {row.text.split()[0] for row in found}
    assert docs.schema == pipeline.mixed_sources(spark, docs.limit(0), "").schema
