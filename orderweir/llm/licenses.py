"""Detect file licenses by TF-IDF cosine similarity, falling back to the nearest license file.

Candidate notices are extracted from anywhere in a text, as single lines and as blocks of lines
containing license keywords. Their sparse vectors are stored as (term, weight) rows, so cosine
similarity is a join with the template terms followed by a sum. Files with identical notices are
scored once. IDF is computed from the templates only, so scores do not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from orderweir.llm.frames import salted_left_join, text_or_empty
from orderweir.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderweir.operators.joins import broadcast_if_small
from orderweir.storage import materialize

UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
KEYWORD_PATTERN = (
    r"(?i:(?=[cglmprw])(?:licen[cs]|copyright|creative commons|cc[ -]by|rights reserved"
    r"|[gm]pl\b|public domain|permission|redistribut|warrant))"
)
KEYWORD_LINE_PATTERN = rf"(?m)^.*?{KEYWORD_PATTERN}.*"
# Keyword lines separated by at most three other lines. The repetition limit bounds the regex
# engine's stack depth; a longer block continues in the next match.
KEYWORD_BLOCK_PATTERN = (
    rf"{KEYWORD_LINE_PATTERN}(?:(?:\R.*+){{0,3}}?\R.*?{KEYWORD_PATTERN}.*){{0,60}}"
)
# Words, and version numbers without a trailing ".0". Years are too long to match.
TERM_PATTERN = r"(\p{L}+|(?<![0-9])[0-9]{1,2}(?![0-9])(?:\.[1-9])?)(?:\.0)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_score: float = 0.75,
    *,
    id_col: str = "doc_id",
    repository_col: str = "repository",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `repository`, `path` and detected `license` of every input row.

    `origin` is `own` for a notice in the file, `inherited` for the nearest license file in the same
    or an ancestor directory, or `none`. `score` is the cosine similarity, and `stated_in` is the
    path of the matched file. An unmatched license file gets `NOASSERTION` and still overrides those
    in ancestor directories. Named licenses take precedence over "all rights reserved", then the
    highest score is chosen, with ties broken by name and path.

    Texts are scanned without truncation, and files with null or empty text can only inherit a
    license. Null repositories form one group, and a null path is placed at the repository root.
    Null ids and duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    path_parts = split(coalesce(col(path_col), lit("")), "/")
    dir_parts = F.filter(
        F.slice(path_parts, 1, size(path_parts) - 1), lambda part: ~part.isin("", ".")
    )
    normalized_files = files.select(
        col(id_col).alias("id"),
        col(path_col).alias("path"),
        struct(col(repository_col).alias("repository"), dir_parts.alias("steps")).alias(
            "folder"
        ),
        element_at(path_parts, -1).rlike(LICENSE_FILE_PATTERN).alias("is_license_file"),
        text_or_empty(text_col).alias("text"),
    )
    file_notices = normalized_files.withColumn("notices", _extract_notices()).drop(
        "text"
    )
    file_notices = materialize(
        file_notices.withColumn("wording", xxhash64("notices")), "notices"
    )

    distinct_notices = (
        file_notices.filter(size("notices") > 0).select("wording", "notices").distinct()
    )
    matches = _match_templates(distinct_notices, templates, min_score)
    license_name = coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    direct_match = struct(
        license_name.alias("license"), "score", col("path").alias("stated_in")
    )
    scored_files = salted_left_join(
        file_notices.drop("notices"), matches, ["wording"], ["id", "path"]
    )
    scored_files = materialize(
        scored_files.withColumn("own", when(license_name.isNotNull(), direct_match)),
        "licenses",
    )

    resolved_match = coalesce("own", "inherited")
    origin = when(col("own").isNotNull(), "own").when(
        resolved_match.isNotNull(), "inherited"
    )
    return salted_left_join(
        scored_files, _inherited_licenses(scored_files), ["folder"], ["id", "path"]
    ).select(
        col("id").alias(id_col),
        "folder.repository",
        "path",
        resolved_match["license"].alias("license"),
        origin.otherwise("none").alias("origin"),
        resolved_match["score"].alias("score"),
        resolved_match["stated_in"].alias("stated_in"),
    )


def _extract_notices() -> Column:
    """Extract distinct keyword lines and blocks, plus the full text for license files."""
    blocks = regexp_extract_all("text", lit(KEYWORD_BLOCK_PATTERN), 0)
    lines_and_blocks = transform(
        blocks,
        lambda block: array_append(
            regexp_extract_all(block, lit(KEYWORD_LINE_PATTERN), 0), block
        ),
    )
    full_text = when(col("is_license_file"), col("text"))
    return array_distinct(
        array_compact(array_append(flatten(lines_and_blocks), full_text))
    )


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    normalized = regexp_replace(normalized, r"v\.? ?(?=[0-9])", " version ")
    terms = explode(regexp_extract_all(normalized, lit(TERM_PATTERN), 1)).alias("term")
    grouped = texts.select(*keys, terms).groupBy(*keys, "term")
    return grouped.agg((1 + log(count("*"))).alias("frequency"))


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Return an inverted index of the templates and the default IDF for unseen terms.

    Each term has its IDF (`rarity`) and `postings` holding L2-normalized TF-IDF weights.
    """
    names, texts = zip(
        *((name, text) for name, texts in templates.items() for text in texts)
    )
    table = pa.table({"license": names, "template": range(len(texts)), "text": texts})

    def compute_idf(doc_freq: Column) -> Column:
        return log((len(templates) + 1) / doc_freq)

    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("frequency") * col("rarity")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    term_index = (
        _term_frequencies(spark.createDataFrame(table), ["license", "template"])
        .withColumn("rarity", compute_idf(doc_freq))
        .withColumn("share", weight / norm)
        .groupBy("term", "rarity")
        .agg(collect_list(struct("license", "template", "share")).alias("postings"))
    )
    return materialize(term_index, "license-terms"), compute_idf(lit(1))


def _match_templates(
    distinct_notices: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_score: float,
) -> DataFrame:
    """Return the best `license` and `score` for each notice hash (`wording`) with a match.

    Repartitioning by `wording` lets the window and all aggregations share one shuffle.
    """
    term_index, default_idf = _template_vectors(
        distinct_notices.sparkSession, templates
    )
    notices = distinct_notices.repartition("wording").select(
        "wording", posexplode("notices").alias("notice", "text")
    )
    weight = col("frequency") * coalesce("rarity", default_idf)
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("wording", "notice")))
    return (
        _term_frequencies(notices, ["wording", "notice"])
        .join(broadcast_if_small(term_index), "term", "left")
        .withColumn("own_share", weight / norm)
        .select("wording", "notice", "own_share", inline("postings"))
        .groupBy("wording", "notice", "license", "template")
        .agg(F.round(F.sum(col("own_share") * col("share")), 9).alias("score"))
        .filter(col("score") >= min_score)
        .groupBy("wording")
        .agg(_best_match(struct("license", "score")).alias("best"))
        .select("wording", "best.*")
    )


def _best_match(match: Column) -> Column:
    name = match["license"]
    precedence = struct(
        name == UNKNOWN_LICENSE, name == ALL_RIGHTS_RESERVED, -match["score"], match
    )
    return min_by(match, precedence)


def _inherited_licenses(scored_files: DataFrame) -> DataFrame:
    """Resolve each directory's license from the nearest license file in it or an ancestor."""
    declared_licenses = (
        scored_files.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(_best_match(col("own")).alias("stated"))
    )
    depth = explode(sequence(lit(0), size("folder.steps")))
    ancestor = col("folder").withField(
        "steps", F.slice("folder.steps", 1, col("depth"))
    )
    paths = scored_files.select("folder").distinct().withColumn("depth", depth)
    return (
        salted_left_join(
            paths.withColumn("ancestor", ancestor),
            declared_licenses,
            ["ancestor"],
            ["folder"],
        )
        .filter(col("stated").isNotNull())
        .groupBy("folder")
        .agg(max_by("stated", "depth").alias("inherited"))
    )
