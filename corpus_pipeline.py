"""From raw documents to training tokens.

Each stage works on everything that the one before it kept, and its result is
written before the next one starts: rejected documents go, one document of
each near-duplicate group stays, documents with benchmark passages go,
personal data is masked, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm import bpe, decontamination, near_duplicates, pii, quality
from gridsettle.llm.common import documents, stored
from gridsettle.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
