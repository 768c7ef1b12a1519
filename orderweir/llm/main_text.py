"""Extract the main text of web pages by classifying flat text blocks, without a shuffle.

Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010). A decision
tree classifies each block using the word count and link density of the block and its neighbours,
plus hints from the surrounding markup. Python only splits the HTML into blocks. Spark SQL computes
the features, identically for training and inference, and applies the tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr, inline, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderweir.llm import arrays
from orderweir.llm.decision_tree import Split, Tree, fit_tree, tree_to_sql
from orderweir.llm.frames import text_or_empty
from orderweir.llm.html_blocks import BLOCK_TYPE, UNMARKED, text_blocks
from orderweir.llm.page_examples import generate_example_pages

# SQL expressions over `block`, the element at index `at` in a page's `blocks`. `best_zone` is the
# highest zone on the page that contains body text.
FEATURES = {
    "zones_below_best": "best_zone - block.zone",
    "zone": "block.zone",
    "is_heading": "block.is_heading",
    "words": "block.words",
    "link_density": "block.link_density",
    "previous_words": "coalesce(get(blocks, at - 1).words, 0)",
    "previous_link_density": "coalesce(get(blocks, at - 1).link_density, 0)",
    "next_words": "coalesce(get(blocks, at + 1).words, 0)",
    "next_link_density": "coalesce(get(blocks, at + 1).link_density, 0)",
}


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 50_000,
    depth: int = 9,
    leaf_rows: int = 3,
) -> Tree:
    """Train a main-text block classifier on pages with `html` and `main_text` columns.

    Collects features for at most `max_blocks` blocks, sampled by hash. If the sample has blocks
    both with and without content markup, the root always splits on that, so rules learned from
    unmarked pages cannot drop an article's short paragraphs.
    """
    features_sql = (
        f"cast(array({', '.join(FEATURES.values())}) AS array<double>) AS features"
    )
    label_sql = "coalesce(contains(page.main_text, block.text), false) AS is_main"
    examples_sql = f"transform(blocks, (block, at) -> struct({features_sql}, {label_sql}, at AS number))"
    sample = (
        _with_blocks(labelled_pages, ["main_text"], "html")
        .select(
            xxhash64("blocks").alias("page"), inline(_eval_block_expr(examples_sql))
        )
        .orderBy(xxhash64("page", "number"))
        .limit(max_blocks)
        .toArrow()
    )
    features = np.array(sample["features"].to_pylist()).reshape(-1, len(FEATURES))
    labels = np.array(sample["is_main"].to_pylist(), bool)
    zone_index = list(FEATURES).index("zone")
    lacks_content_markup = features[:, zone_index] <= UNMARKED
    if lacks_content_markup.all() or not lacks_content_markup.any():
        return fit_tree(features, labels, depth, leaf_rows)
    subtrees = (
        fit_tree(features[mask], labels[mask], depth, leaf_rows)
        for mask in (lacks_content_markup, ~lacks_content_markup)
    )
    return Split(zone_index, UNMARKED, *subtrees)


def extract_main_text(
    pages: DataFrame,
    tree: Tree | None = None,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return `keep_cols` and the main `text` (content blocks joined by spaces) for every row.

    If `tree` is omitted, one is trained on the built-in example pages. Pages are parsed without
    truncation; null, empty or boilerplate-only pages produce an empty string. Nulls in `keep_cols`
    and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    if tree is None:
        tree = train_block_tree(
            pages.sparkSession.createDataFrame(generate_example_pages()), leaf_rows=10
        )
    is_main = tree_to_sql(tree, list(FEATURES.values()))
    text = array_join(
        _eval_block_expr(f"filter(blocks, (block, at) -> {is_main}).text"), " "
    )
    return _with_blocks(pages, keep_cols, html_col).select("page.*", text.alias("text"))


def _with_blocks(
    pages: DataFrame, keep_cols: Sequence[str], html_col: str
) -> DataFrame:
    """Parse the HTML into `blocks` and pack `keep_cols` into a `page` struct."""
    blocks_schema = StructType.fromDDL(f"blocks array<{BLOCK_TYPE}>")
    blocks_type = to_arrow_schema(blocks_schema).field("blocks").type

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "html"):
            blocks = pa.array(map(text_blocks, batch["html"].to_pylist()), blocks_type)
            yield pa.record_batch({"page": batch["page"], "blocks": blocks})

    packed = pages.select(
        struct(*keep_cols).alias("page"), text_or_empty(html_col).alias("html")
    )
    return packed.mapInArrow(
        parse_blocks, StructType([packed.schema["page"], *blocks_schema])
    )


def _eval_block_expr(sql: str) -> Column:
    """Evaluate `sql` with `best_zone` computed once per page; as a column it would be inlined."""
    body_blocks = (
        "filter(blocks, block -> block.link_density < 0.5 AND block.is_heading = 0)"
    )
    best_zone = f"greatest(array_max({body_blocks}.zone), {UNMARKED})"
    return expr(f"transform(array({best_zone}), best_zone -> {sql})[0]")
