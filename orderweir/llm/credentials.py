"""Secret detection in pure Spark SQL, using ownership to distinguish secrets from copied examples.

Regex patterns extract candidates, then distinct repositories and owners are counted per candidate
hash across the corpus. A value shared by many owners is treated as a documentation example, while
a random-looking value with only one or two owners is probably live. Only hashes and offsets are
shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from orderweir.llm.frames import unused_column_name, text_or_empty
from orderweir.operators.joins import MAX_BROADCAST_ROWS, with_group_totals
from orderweir.storage import materialize


@dataclass(frozen=True)
class SecretDetector:
    """A rule that detects candidate secrets as leftmost, non-overlapping matches of a Java regex.

    `group` is the capture group containing the secret and must end where the match ends. Secrets
    shorter than `min_length` are dropped. Texts containing none of the `clues` substrings are
    skipped. Matches from a `tentative` detector are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ("",)
    tentative: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        clues=("=", ":"),
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    SecretDetector("hex", r"[0-9a-f]{32,}"),
    SecretDetector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]+[A-Z])[\w+-]+",
        tentative=True,
    ),
)

# Words and character sequences commonly used as placeholders for real secrets.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|your[_-]|123456|(.)\1{5}"
)
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class SecretScanConfig:
    """Detectors, thresholds and input columns for a secret scan.

    If `repository_col` is unset, each distinct text per owner counts as a repository. A value is
    classified as an example when it occurs across at least `example_owners` owners and
    `example_repositories` repositories.
    """

    detectors: tuple[SecretDetector, ...] = DETECTORS
    example_owners: int = 3
    example_repositories: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    owner_col: str = "source"
    repository_col: str | None = None


def find_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return each input row's id and secret `spans`, sorted by start offset, then detector order.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, the `digest` of its
    value, that value's `owners` and `repositories` counts, and a `verdict`: `example` if widely
    copied, otherwise `live` if it looks random, otherwise `filler`. `match_start` is the offset of
    the full match, which for an assignment starts at the keyword before the value.

    Texts are scanned in full regardless of length; null or empty texts have no spans. A null id,
    owner or repository is treated as a regular value. Duplicate rows each get their spans but do
    not inflate the counts. Empty input returns no rows, and other columns are ignored.
    """
    fields = (
        "start",
        "order",
        "end",
        "kind",
        "verdict",
        "digest",
        "owners",
        "repositories",
    )
    sorted_spans = array_sort(collect_list(struct(*fields, "match_start")))
    spans_df = (
        _classify_spans(docs, scan).groupBy("doc").agg(sorted_spans.alias("spans"))
    )
    spans = transform("spans", lambda span: span.dropFields("order"))
    return (
        docs.select(_document_key(scan).alias("doc"))
        .join(spans_df, "doc", "left")
        .select(
            col("doc.id").alias(scan.id_col), coalesce(spans, array()).alias("spans")
        )
    )


def redact_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    mask: str = "<SECRET>",
    keep_examples: bool = False,
) -> DataFrame:
    """Return every row of `docs` with the spans reported by `find_secrets` replaced by `mask`.

    Overlapping spans are merged into one mask. Texts without spans, including nulls, and all other
    columns are unchanged. Examples are redacted unless `keep_examples` is set, because a leaked
    key can also be widely copied.
    """
    spans_df = _classify_spans(docs, scan)
    if keep_examples:
        spans_df = spans_df.filter(col("verdict") != "example")
    spans_df = materialize(
        spans_df.select("doc", "byte_start", "byte_end"), "secret-spans"
    )

    window = Window.partitionBy("doc").orderBy("byte_start", "byte_end")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(col("covered").alias("start"), col("byte_start").alias("end"))
    gaps = array_sort(collect_list(when(col("byte_start") >= col("covered"), gap)))
    redaction_col = unused_column_name(docs, "cut")
    redactions_df = (
        spans_df.withColumn("covered", coalesce(prev_max_end, lit(0)))
        .groupBy("doc")
        .agg(gaps.alias("gaps"), F.max("byte_end").alias("tail"))
        .select(struct("*").alias(redaction_col))
    )
    if spans_df.count() <= MAX_BROADCAST_ROWS:
        redactions_df = broadcast(redactions_df)

    def apply_mask(text_bytes: Column) -> Column:
        gap_bytes = transform(
            f"{redaction_col}.gaps",
            lambda g: substr(text_bytes, g.start + 1, g.end - g.start),
        )
        segments = array_append(
            gap_bytes, substr(text_bytes, col(f"{redaction_col}.tail") + 1)
        )
        return array_join(segments.cast("array<string>"), mask)

    # Byte offsets resolve in constant time; code point offsets rescan from the start each time.
    redacted = transform(
        array(text_or_empty(scan.text_col).cast("binary")), apply_mask
    )[0]
    text = when(col(redaction_col).isNull(), col(scan.text_col)).otherwise(redacted)
    joined_df = docs.join(
        redactions_df, _document_key(scan) == col(f"{redaction_col}.doc"), "left"
    )
    return joined_df.withColumn(scan.text_col, text).drop(redaction_col)


def _document_key(scan: SecretScanConfig) -> Column:
    """Build an (id, content hash) key that distinguishes documents with null or duplicate ids."""
    return struct(
        col(scan.id_col).alias("id"), xxhash64(scan.text_col).alias("content")
    )


def _classify_spans(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Classify candidates and return one row per reported span in each distinct document."""
    candidates_df = with_group_totals(
        materialize(_find_candidates(docs, scan), "secret-candidates"),
        ["digest"],
        ["doc"],
        owners=count_distinct("owner"),
        repositories=count_distinct("repository"),
    )
    is_example = (col("owners") >= scan.example_owners) & (
        col("repositories") >= scan.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("is_random"), "live").otherwise("filler")
    )
    window = Window.partitionBy("doc", "order").orderBy("match")
    end = F.sum("advance").over(window)
    byte_end = F.sum("byte_advance").over(window)
    return (
        candidates_df.repartition("doc")
        .dropDuplicates(["doc", "order", "match"])
        .withColumns({"end": end, "byte_end": byte_end, "verdict": verdict})
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("byte_start", col("byte_end") - col("byte_length"))
        .filter(col("is_long") & (~col("tentative") | (col("verdict") == "live")))
    )


def _find_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Return one row per match, with delta-encoded end offsets that a running sum decodes."""
    texts_df = docs.select(
        _document_key(scan).alias("doc"),
        xxhash64(scan.owner_col).alias("owner"),
        xxhash64(scan.owner_col, scan.repository_col or scan.text_col).alias(
            "repository"
        ),
        text_or_empty(scan.text_col).alias("text"),
    )
    matches = [
        _detector_matches(detector, index)
        for index, detector in enumerate(scan.detectors)
    ]
    all_matches = flatten(array_compact(array(*matches)))
    return texts_df.select("doc", "owner", "repository", inline(all_matches))


def _detector_matches(detector: SecretDetector, detector_index: int) -> Column:
    text = col("text")
    pattern = lit(detector.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )

    def build_match_struct(part: Column, match_index: Column) -> Column:
        consumed_text = concat(part["gap"], part["whole"])
        secret = part["secret"]
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector_index).alias("order"),
            lit(detector.tentative).alias("tentative"),
            match_index.alias("match"),
            length(consumed_text).alias("advance"),
            octet_length(consumed_text).alias("byte_advance"),
            length(part["whole"]).alias("match_length"),
            length(secret).alias("length"),
            octet_length(secret).alias("byte_length"),
            sha2(secret, 256).alias("digest"),
            (length(secret) >= detector.min_length).alias("is_long"),
            _looks_random(secret).alias("is_random"),
        )

    has_match = reduce(or_, map(text.contains, detector.clues)) & text.rlike(
        detector.pattern
    )
    matched_parts = F.filter(parts, lambda part: part["whole"].isNotNull())
    return when(has_match, transform(matched_parts, build_match_struct))


def _looks_random(secret: Column) -> Column:
    has_varied_chars = (
        size(array_distinct(split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        has_varied_chars
        & secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(PLACEHOLDER_PATTERN)
    )
