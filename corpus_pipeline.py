"""A cleaning pipeline for training text: toxic documents out, duplicates out, personal data masked, the rest packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` stores each
result in the session's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendsight.llm import exact_dedup, pii, simhash, toxicity
from lendsight.llm.common import stored
from lendsight.llm.jobs import pack_documents, toxicity_model


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.3, by a model trained on the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers masked."""
    return pii.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents goes in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, data_dir), stage[0]), STAGES, _table(spark, data_dir, "documents"))
