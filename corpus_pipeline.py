"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before wrote. All but the last return the columns
of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.jaccard_join import near_duplicate_groups
from marketlens.llm.language import UNDETERMINED, fit_language_model, predict_language
from marketlens.llm.mixing import mixed_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.queries import SEQUENCE_TOKENS, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts that are null or have no letter go.

    The language found replaces the label, which may be missing or wrong. Each row
    is judged for itself, even where ids repeat or are null.
    """
    model = fit_language_model(docs.select("doc_id", "text", "lang"))
    found = predict_language(docs.withColumn("_whole_text", F.col("text")), model).where(f"lang_pred != '{UNDETERMINED}'")
    return found.withColumns({"text": F.col("_whole_text"), "lang": F.col("lang_pred")}).select(*docs.columns)


def _by_content(docs: DataFrame) -> DataFrame:
    """Documents under a hash of all their columns instead of doc_id, which may repeat or be null."""
    return docs.withColumn("_own_id", F.col("doc_id")).withColumn("doc_id", F.xxhash64(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and of rows that are equal in every column."""
    keyed = _by_content(docs)
    groups = near_duplicate_groups(keyed)
    chosen = groups.where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    # Only rows that repeat need a shuffle to leave one of them.
    single = keyed.join(chosen.where("count = 1"), "doc_id", "left_semi")
    repeated = keyed.join(chosen.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).withColumn("doc_id", F.col("_own_id")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take of every source the words that its weight in the mix asks for, some twice.

    Documents whose ids repeat or are null take part like all others.
    """
    return mixed_documents(_by_content(docs)).withColumn("doc_id", F.col("_own_id")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder in spark.checkpoint.dir and read again."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
