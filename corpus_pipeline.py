"""Prepare a document corpus for language-model training.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
last returns where their tokens lie in training sequences.  ``folder`` holds the
``labels`` and ``benchmark`` tables that stages learn from and compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repograph.llm.decontamination import contaminated_documents
from repograph.llm.near_duplicates import near_duplicate_classes
from repograph.llm.packing import pack_documents
from repograph.llm.personal_data import without_personal_data
from repograph.llm.reports import tokenizer_file
from repograph.llm.tables import broadcast_if_small
from repograph.llm.toxicity import without_toxic
from repograph.session import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one of smallest id, of each class of near-duplicates."""
    copies = near_duplicate_classes(docs).filter("not kept").select("doc_id")
    return _without(docs, stored(copies, "copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    found = contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, stored(found.select("doc_id").distinct(), "contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document and their place in training sequences."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
