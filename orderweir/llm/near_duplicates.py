"""Cluster near-duplicate documents using Order MinHash and banded alignment.

No step generates all pairs in a group or loads a whole group into one task:

1. Texts with identical word sequences collapse to one node, so exact duplicates add no more work.
2. Nodes with a matching sketch share an LSH bucket, and each is aligned with the bucket's pivot.
   This connects almost every cluster, regardless of size, with one alignment per member.
3. A bucket that still spans several provisional clusters (`family`) may contain missed links. For
   those nodes, an exact prefix filter on their rarest shingles finds all remaining candidate
   pairs, which are also aligned. Texts that only share a passage are filtered out here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderweir.llm import arrays, order_minhash
from orderweir.llm.frames import (
    limit_arrow_batches,
    salted_left_join,
    unused_column_name,
    text_or_empty,
)
from orderweir.llm.order_minhash import SLACK, SimilarityConfig
from orderweir.operators.components import component_labels
from orderweir.operators.joins import (
    broadcast_if_small,
    compute_salt,
    with_group_totals,
)
from orderweir.storage import materialize

ENTRIES_PER_SALT = 1024
SIZE_CLASS_RATIO = 1.01


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each integer document id with its cluster (`class_id`) and a `kept` flag.

    A cluster is a connected component of near duplicates. Its id is its smallest document id, and
    that document is kept. Texts are compared without truncation. Null, empty and blank texts are
    duplicates of each other, and a text shorter than a shingle only matches exact duplicates.

    Rows sharing an id are one document; if their texts differ, the one with the smallest hash is
    used. Rows with a null id are dropped. Empty input returns no rows, and other columns are
    ignored.
    """
    return _assign_clusters(docs, likeness, id_col, text_col).select(
        col("id").alias(id_col),
        "class_id",
        (col("id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per cluster from `cluster_near_duplicates`, plus rows with a null id.

    Most rows only need an anti join against the duplicate ids. Their text is not shuffled if those
    ids are small enough to broadcast, and is shuffled once otherwise.
    """
    is_kept = col("id") == col("class_id")
    has_duplicate_id = col("rows") > 1
    clusters = _assign_clusters(docs, likeness, id_col, text_col)
    duplicates = materialize(clusters.filter(~is_kept | has_duplicate_id), "contested")

    key_col = unused_column_name(docs, "key")
    doc_id = col(id_col).cast("long")
    duplicate_ids = broadcast_if_small(duplicates.select(col("id").alias(key_col)))
    unique_docs = docs.filter(doc_id.isNotNull()).join(
        duplicate_ids, doc_id == col(key_col), "left_anti"
    )
    canonical_keys = duplicates.filter(is_kept).select(
        struct("id", "content").alias(key_col)
    )
    deduplicated_docs = (
        docs.withColumn(key_col, struct(*_document_key_columns(id_col, text_col)))
        .join(broadcast_if_small(canonical_keys), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated_docs).union(docs.filter(doc_id.isNull()))


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [col(id_col).cast("long").alias("id"), xxhash64(text_col).alias("content")]


def _assign_clusters(
    docs: DataFrame, likeness: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        *_document_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    documents = _sketch_documents(texts, likeness)
    members = _shared_buckets(documents)
    words = _candidate_word_hashes(texts, members)

    pivot_links = materialize(
        _verify_pairs(_pairs_with_pivots(members), words, likeness), "links"
    )
    unresolved_nodes = materialize(
        _unresolved_bucket_nodes(members, pivot_links), "open-nodes"
    )
    candidate_pairs = _prefix_filter_pairs(unresolved_nodes, words, likeness)
    links = _verify_pairs(candidate_pairs, words, likeness).union(
        pivot_links.select("node", "pivot")
    )
    components = component_labels(links, "node", "pivot")

    clustered = salted_left_join(
        documents.drop("buckets"), components, ["node"], ["id"]
    )
    return clustered.select(
        "id", "content", "rows", coalesce("component", "node").alias("class_id")
    )


def _sketch_documents(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each id's row count (`rows`), LSH `buckets` and `node`.

    `node` is the smallest id with the same word sequence.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, word_offsets = arrays.word_hashes(batch["text"])
            shingles, offsets = arrays.hash_shingles(
                words, word_offsets, likeness.shingle_words
            )
            occurrence_hashes = order_minhash.hash_occurrences(shingles, offsets)
            bucket_keys = order_minhash.sketch(
                occurrence_hashes, offsets, likeness
            ).astype(np.int64)
            fingerprints = [
                hashlib.blake2b(doc_words, digest_size=16).digest()
                for doc_words in np.split(words, word_offsets[1:-1])
            ]
            columns = [batch["id"], batch["content"], fingerprints, list(bucket_keys)]
            yield pa.record_batch(columns, ["id", "content", "wording", "buckets"])

    schema = "id bigint, content bigint, wording binary, buckets array<bigint>"
    canonical_text = F.min(struct("content", "wording", "buckets")).alias("text")
    by_id = (
        texts.mapInArrow(compute_sketches, schema)
        .groupBy("id")
        .agg(canonical_text, count("*").alias("rows"))
    )
    sketches = materialize(by_id.select("id", "rows", "text.*"), "sketches")
    documents = with_group_totals(sketches, ["wording"], ["id"], node=F.min("id"))
    return materialize(documents.drop("wording"), "nodes")


def _shared_buckets(documents: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one node.

    `crowd` is the bucket size, and `company` is the total size of a node's shared buckets.
    `is_first` flags one row per node.
    """
    nodes = documents.filter(col("id") == col("node"))
    entries = nodes.select("node", "content", explode("buckets").alias("bucket"))
    node_window = Window.partitionBy("node")
    members = (
        with_group_totals(entries, ["bucket"], ["node"], crowd=count("*"))
        .filter(col("crowd") > 1)
        .withColumn("company", F.sum("crowd").over(node_window))
        .withColumn("is_first", col("bucket") == F.min("bucket").over(node_window))
    )
    return materialize(members, "buckets")


def _candidate_word_hashes(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize word hashes for the nodes that share a bucket. No other text is stored."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, offsets = arrays.word_hashes(batch["text"])
            packed = arrays.from_byte_buffers(words, offsets * words.itemsize).cast(
                pa.binary()
            )
            yield pa.record_batch({"node": batch["id"], "words": packed})

    candidate_keys = members.filter("is_first").select(
        col("node").alias("id"), "content"
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), ["id", "content"], "left_semi"
    )
    words = candidate_texts.mapInArrow(hash_words, "node bigint, words binary")
    return materialize(words.dropDuplicates(["node"]), "words")


def _unpack_shingles(
    packed: pa.Array, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffers(packed)
    return arrays.hash_shingles(
        data.view(np.uint32), offsets // 4, likeness.shingle_words
    )


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's pivot.

    The pivot has the largest total bucket size (`company`), a proxy for centrality in its cluster.
    """
    pivot = F.max(struct("company", col("node").alias("pivot")))
    paired = with_group_totals(members, ["bucket"], ["node"], centre=pivot)
    return paired.select("node", "centre.*").filter(col("node") != col("pivot"))


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `pivot`) pairs that meet the similarity threshold.

    The join is salted because a pivot can appear in any number of pairs.
    """

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "words"):
            sides = [
                _unpack_shingles(batch[name], likeness)
                for name in ("words", "pivot_words")
            ]
            sequences = zip(
                *(np.split(shingles, offsets[1:-1]) for shingles, offsets in sides)
            )
            is_similar = [
                order_minhash.are_similar(*pair, likeness.threshold)
                for pair in sequences
            ]
            yield batch.drop_columns(["words", "pivot_words"]).filter(
                pa.array(is_similar)
            )

    salted = materialize(pairs.distinct(), "pairs").withColumn(
        "salt", compute_salt(pairs, ["node"])
    )
    pivots = salted.select("pivot", "salt").distinct()
    lengths = octet_length("words"), octet_length("pivot_words")
    pairs_with_words = (
        salted.join(words, "node")
        .join(
            pivots.join(words.toDF("pivot", "pivot_words"), "pivot"), ["pivot", "salt"]
        )
        .filter(least(*lengths) >= (likeness.threshold - SLACK) * greatest(*lengths))
    )
    return pairs_with_words.select(*pairs.columns, "words", "pivot_words").mapInArrow(
        filter_similar, pairs.schema
    )


def _unresolved_bucket_nodes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return nodes in buckets that span several provisional clusters and have over two members.

    A node's provisional cluster (`family`) is identified by whichever of the node and its linked
    pivots has the largest total bucket size (`company`).
    """
    edges = members.withColumn("pivot", col("node")).unionByName(
        links, allowMissingColumns=True
    )
    provisional_cluster = F.max(struct("company", "pivot")).over(
        Window.partitionBy("node")
    )
    clustered = edges.withColumn("family", provisional_cluster).filter(col("crowd") > 2)
    is_unresolved = F.min("family.pivot") != F.max("family.pivot")
    flagged = with_group_totals(clustered, ["bucket"], ["node"], is_open=is_unresolved)
    return flagged.filter("is_open").select("node", "family").distinct()


def _rare_shingles(
    nodes: DataFrame, words: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest shared with a near duplicate.

    Only the rarest shared shingle and more frequent ones can match, which gives an upper bound
    (`reach`) on the other document's size. See Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008).
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "words"):
            shingles, offsets = _unpack_shingles(batch["words"], likeness)
            occurrence_hashes = order_minhash.hash_occurrences(
                shingles, offsets
            ).astype(np.int64)
            sizes = np.diff(offsets)
            columns = [
                np.repeat(batch["node"].to_numpy(), sizes),
                np.repeat(sizes, sizes),
                occurrence_hashes,
            ]
            yield pa.record_batch(columns, ["node", "size", "shingle"])

    node_words = words.join(
        broadcast_if_small(nodes.select("node")), "node", "left_semi"
    )
    entries = node_words.mapInArrow(
        explode_shingles, "node bigint, size bigint, shingle bigint"
    )
    entries = materialize(entries, "shingles")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    max_overlap = row_number().over(frequency_window)
    threshold = likeness.threshold - SLACK
    return (
        with_group_totals(entries, ["shingle"], ["node"], holders=count("*"))
        .filter(col("holders") > 1)
        .withColumn("reach", floor(max_overlap * (1 + 1 / threshold)) - col("size"))
        .filter(col("reach") >= floor(threshold * col("size")))
        .join(nodes, "node")
        .drop("holders")
    )


def _prefix_filter_pairs(
    nodes: DataFrame, words: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs whose nodes are in different provisional clusters.

    For each shingle, the most central cluster is excluded from the probe side, so its members are
    never joined to each other. Other nodes probe only the size classes within their length bounds.
    """
    entries = with_group_totals(
        materialize(_rare_shingles(nodes, words, likeness), "rare-shingles"),
        ["shingle"],
        ["node"],
        central=F.max("family"),
        shortest=F.min("size"),
        longest=F.max("size"),
        salts=ceil(count("*") / ENTRIES_PER_SALT),
    )
    entries = entries.withColumn("waits", col("family") == col("central"))

    def to_size_class(size: Column) -> Column:
        return floor(log(SIZE_CLASS_RATIO, size))

    min_size = greatest("shortest", floor((likeness.threshold - SLACK) * col("size")))
    max_size = least("longest", "reach")
    node_info = struct("node", "family", "size", "reach", "waits")
    probe_entries = (
        entries.filter(~col("waits") & (min_size <= max_size))
        .withColumn(
            "size_class",
            explode(sequence(to_size_class(min_size), to_size_class(max_size))),
        )
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .select("shingle", "size_class", "salt", node_info.alias("seeker"))
    )
    index_entries = entries.select(
        "shingle",
        to_size_class(col("size")).alias("size_class"),
        pmod(xxhash64("node"), "salts").alias("salt"),
        node_info.alias("found"),
    )
    probe, candidate = col("seeker"), col("found")
    return (
        probe_entries.join(index_entries, ["shingle", "size_class", "salt"])
        .filter(
            (probe.family != candidate.family)
            & (candidate.waits | (probe.node < candidate.node))
        )
        .filter((candidate.size <= probe.reach) & (probe.size <= candidate.reach))
        .select(candidate.node.alias("node"), probe.node.alias("pivot"))
    )
