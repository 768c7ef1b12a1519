"""Mix sources to target weights using hash-threshold sampling in pure Spark SQL.

Every document has a deterministic sampling hash (`draw`). Each source is repeated for as many full
epochs as fit its target, and documents with a hash below a threshold get one extra copy. The
threshold comes from a histogram of word counts by hash prefix; only the bucket in which the target
is reached is then refined. Documents are never sorted, so a large source costs no more than its
histogram.

Samples are nested: the mix for a smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderweir.llm.frames import unused_column_name, text_or_empty
from orderweir.operators.joins import broadcast_if_small
from orderweir.operators.ordered import with_row_number_and_neighbours
from orderweir.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of hash bits resolved at each histogram level, from coarsest to finest.
LEVEL_BITS = (12, 20)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` maps sources to weights; omitted sources get zero. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    `max_repeats` times its word count, and any shortfall is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_repeats: int = 2
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights of zero or more and at least one repeat"
            )


def compute_mix_counts(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute each document's copy count per budget (a multiple of the word count of `docs`).

    Returns one row per input row and budget: the id, `size` in words, `source_size`, the source's
    `target`, sampled words (`taken`), `copies`, `source` and `budget`. A source deviates from its
    target by at most half the words that share one 32-bit hash, which is normally one document.

    Null or empty text has size 0, and a source with no words contributes nothing. Null sources form
    one group. Rows with a duplicate id are all counted and share a hash; rows with a null id are
    hashed by text. Empty input returns no rows, and other columns are ignored.
    """
    sizes = _document_sizes(docs, config)
    plan = broadcast_if_small(_build_sampling_plan(sizes, config, budgets))
    copies = _copy_count(col("draw"), col("epochs"), col("threshold"))
    return sizes.join(plan, col("source").eqNullSafe(col("planned"))).select(
        col("id").alias(config.id_col),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "budget",
    )


def mix_documents(docs: DataFrame, config: MixConfig, budget: float) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated according to `compute_mix_counts`."""
    plan_col = unused_column_name(docs, "rule")
    plan = _build_sampling_plan(_document_sizes(docs, config), config, [budget]).select(
        struct("*").alias(plan_col)
    )
    same_source = col(config.source_col).eqNullSafe(col(f"{plan_col}.planned"))
    copies = _copy_count(
        _sampling_hash(config), col(f"{plan_col}.epochs"), col(f"{plan_col}.threshold")
    )
    docs_with_plan = docs.join(broadcast_if_small(plan), same_source)
    return docs_with_plan.withColumn(
        plan_col, explode(array_repeat(lit(0), copies))
    ).drop(plan_col)


def _sampling_hash(config: MixConfig) -> Column:
    fallback_key = when(col(config.id_col).isNull(), col(config.text_col))
    hashed = xxhash64(lit(config.seed), config.id_col, fallback_key)
    return shiftrightunsigned(hashed, 64 - sum(LEVEL_BITS))


def _copy_count(sampling_hash: Column, epochs: Column, threshold: Column) -> Column:
    return epochs + (sampling_hash < threshold).cast("int")


def _document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize word counts once so that later stages read only four narrow columns."""
    sizes = docs.select(
        col(config.id_col).alias("id"),
        col(config.source_col).alias("source"),
        regexp_count(text_or_empty(config.text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        _sampling_hash(config).alias("draw"),
    )
    return materialize(sizes, "mix-sizes")


def _build_sampling_plan(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Return the full `epochs` and the remainder's hash `threshold` per source and budget."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    plan = _allocate_budgets(sizes, config, budgets).select(
        col("source").alias("planned"),
        "budget",
        "source_size",
        "target",
        epochs.alias("epochs"),
        lit(0).cast("long").alias("threshold"),
        greatest(col("target") - epochs * col("source_size"), lit(0.0)).alias(
            "missing"
        ),
    )
    remaining_bits = sum(LEVEL_BITS)
    for bits in LEVEL_BITS:
        plan = _refine_thresholds(
            sizes, materialize(plan, "mix-plan"), remaining_bits, remaining_bits - bits
        )
        remaining_bits -= bits
    return materialize(plan, "mix-plan")


def _allocate_budgets(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Allocate each budget by weight, subject to per-source caps (water-filling).

    Sources saturate in order of cap / weight (`level`). Assuming all sources below a given level
    are saturated gives a share per unit of weight for the rest; the true share is the maximum.
    The windows process one row per level: N words allow fewer than sqrt(2N) + 1 distinct source
    sizes, regardless of the number of sources. The broadcast table has one row per budget.
    """
    sources = _with_source_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    budget = explode(lit(sorted(set(map(float, budgets)))))
    cap = col("source_size") * lit(float(config.max_repeats))

    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(asc_nulls_last("level"))
    desc_window = budget_window.orderBy(desc_nulls_first("level"))
    budget_words = col("budget") * F.sum("source_size").over(budget_window)
    share = try_divide(
        budget_words - (F.sum(cap).over(asc_window) - cap),
        F.sum("weight").over(desc_window),
    )
    shares = (
        sources.groupBy(try_divide(cap, "weight").alias("level"))
        .agg(F.sum("source_size").alias("source_size"), F.sum("weight").alias("weight"))
        .withColumn("budget", budget)
        .withColumn("share", coalesce(share, lit(0.0)))
        .groupBy("budget")
        .agg(F.max("share").alias("share"))
    )
    source_shares = sources.withColumn("budget", budget).join(
        broadcast(shares), "budget"
    )
    return source_shares.withColumn("target", least(cap, col("weight") * col("share")))


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `weight`. Row numbering uses range partitions to avoid a single task."""
    if isinstance(config.weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in config.weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))

    sort_cols = ["is_null", "source"]
    partitioned = sources.withColumn("is_null", isnull("source")).repartitionByRange(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        partitioned.withColumn("range", spark_partition_id()), "mix-sources"
    )
    weight_index = ((col("row_no") - 1) % len(config.weights)).cast("int")
    numbered = with_row_number_and_neighbours(partitioned, [], col("range"), sort_cols)
    return numbered.withColumn(
        "weight", get(lit(list(map(float, config.weights))), weight_index)
    )


def _refine_thresholds(
    sizes: DataFrame, plan: DataFrame, coarse_bits: int, fine_bits: int
) -> DataFrame:
    """Narrow each boundary bucket from `2 ** coarse_bits` hash values to `2 ** fine_bits`.

    `threshold` is the bucket's lower bound, and `missing` is the word count still needed from that
    point. The final bucket, a single hash value, is included if that gets closer to the target.
    """
    in_boundary = col("source").eqNullSafe(col("planned")) & (
        shiftright("draw", coarse_bits) == shiftright("threshold", coarse_bits)
    )
    bucket = shiftleft(shiftright("draw", fine_bits), fine_bits)
    histogram = (
        sizes.join(broadcast_if_small(plan), in_boundary)
        .filter(col("missing") > 0)
        .groupBy(*plan.columns, bucket.alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    cumulative_window = Window.partitionBy("planned", "budget").orderBy("bucket")
    shortfall = col("missing")
    bucket_words = col("words")
    rounding = (
        (2 * shortfall >= bucket_words).cast("long") if fine_bits == 0 else lit(0)
    )
    boundaries = (
        histogram.withColumn(
            "missing",
            shortfall - (F.sum(bucket_words).over(cumulative_window) - bucket_words),
        )
        .filter((shortfall > 0) & (shortfall <= bucket_words))
        .withColumn("threshold", col("bucket") + rounding)
    )
    return boundaries.select(*plan.columns).union(plan.filter(shortfall == 0))
