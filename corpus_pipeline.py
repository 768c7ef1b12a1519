"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the
full output of the previous stage. All stages except the last preserve the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from orderweir.llm.credentials import redact_secrets
from orderweir.llm.frames import unused_column_name
from orderweir.llm.mixing import mix_documents
from orderweir.llm.near_duplicates import drop_near_duplicates
from orderweir.llm.pieces import encode_documents
from orderweir.llm.queries import (
    TRAINING_BUDGET,
    TRAINING_MIX,
    read_table,
    toxicity_model,
)
from orderweir.llm.toxicity import drop_toxic
from orderweir.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the labelled data in `sf_dir`.

    Classification uses only each row's full text. Rows with no words or null text are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, per cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` where the text changed. No rows are dropped."""
    original_hash_col = unused_column_name(docs, "original")
    masked = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    is_unchanged = xxhash64("text") == col(original_hash_col)
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return masked.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word count.

    Upsampled rows are exact duplicates and share the same `doc_id`.
    """
    return mix_documents(docs, TRAINING_MIX, TRAINING_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` with its token `ids` and `decoded` text (empty for null text)."""
    return encode_documents(docs, with_decoded=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
