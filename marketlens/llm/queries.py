"""Runs of the corpus operations over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.alignment import aligned_documents
from marketlens.llm.jaccard_join import near_duplicate_groups
from marketlens.llm.language import fit_language_model, predict_language
from marketlens.llm.licenses import license_labels
from marketlens.llm.mixing import mix_sources
from marketlens.llm.neighbors import nearest_neighbors
from marketlens.llm.packing import pack_documents
from marketlens.llm.search import ranked_documents
from marketlens.llm.sharding import shard_by_bytes
from marketlens.llm.tables import shared_path
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.tokens import token_counts

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard. One more shard moves rows, so grown_shard is null."""
    shards = shard_by_bytes(documents(spark, tables_dir))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return license_labels(documents(spark, tables_dir))


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbors(vectors, vectors.where("vec_id % 50 = 0"))


def corpus_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 4,096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed 1,024."""
    return token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a label."""
    texts = documents(spark, tables_dir)
    model = fit_language_model(texts.where(~held_out()).select("doc_id", "text", "lang"))
    return predict_language(texts.select("doc_id", held_out().alias("held_out"), "text"), model)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike to three quarters."""
    return near_duplicate_groups(documents(spark, tables_dir))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of every document."""
    return mix_sources(documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{tables_dir}/benchmark.parquet"), documents(spark, tables_dir))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read them back: the place of every document, with a checksum of its ids."""
    folder = shared_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document under two tokenizers, aligned by their bytes."""
    return aligned_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
