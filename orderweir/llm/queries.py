"""The corpus operators with production settings, each a function of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from orderweir.llm.credentials import DETECTORS, find_secrets
from orderweir.llm.main_text import extract_main_text
from orderweir.llm.mixing import MixConfig, compute_mix_counts
from orderweir.llm.near_duplicates import cluster_near_duplicates
from orderweir.llm.neighbours import nearest_neighbours
from orderweir.llm.pieces import encode_documents
from orderweir.llm.sharding import assign_shards, text_size
from orderweir.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity,
)
from orderweir.llm.vector_duplicates import cluster_vector_duplicates
from orderweir.sources.catalog import table_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), max_repeats=2)
TRAINING_BUDGET = 1.5
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return compute_mix_counts(docs, TRAINING_MIX, [TRAINING_BUDGET]).drop("budget")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    Shards are balanced by bytes. Adding one would move every boundary, so `grown_shard` is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("content"),
    )
    return assign_shards(records, NUM_SHARDS, col("size"), key_col="content").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, and spans as `kind:start:end`.

    A span covers the full match, so for an assignment it runs from the keyword to the value's end.
    `base_sha256` covers only spans from non-tentative detectors.
    """
    kinds = lit([detector.kind for detector in DETECTORS])
    definite_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def to_sort_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(
            span.match_start, array_position(kinds, span.kind), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(array_sort(transform(spans, to_sort_entry))["text"], ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans("kind", kind) for kind in definite_kinds],
        sha2(format_spans(filter_spans("kind", *definite_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours by inner product, among all embeddings, for ids divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine >= 0.95), connected component and keep flag."""
    return cluster_vector_duplicates(read_table(spark, data_dir, "embeddings"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its piece ids and decoded text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_score(toxicity_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
