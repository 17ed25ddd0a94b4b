"""Corpus queries over a folder of Parquet tables: ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repograph.llm.decontamination import contaminated_documents
from repograph.llm.language_model import language_model_scores
from repograph.llm.near_duplicates import near_duplicate_classes
from repograph.llm.packing import pack_documents
from repograph.llm.personal_data import personal_data_spans
from repograph.llm.pieces import round_trip_digests
from repograph.llm.sharding import shard_documents
from repograph.llm.toxicity import toxicity_scores
from repograph.llm.vector_search import top_inner_products


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is under a model of the corpus."""
    return language_model_scores(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector against all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their three-word shingles."""
    return near_duplicate_classes(_table(spark, folder, "documents"), shingle=3, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, with digests of the positions."""
    return personal_data_spans(_table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 24, and its place there."""
    return shard_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's subword ids and of the text they decode to."""
    return round_trip_digests(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
