"""Tests for source mixing against a naive reference for budget redistribution and sorting."""

import re
from collections import Counter, defaultdict

import pytest

from orderweir.llm.mixing import (
    WORD_PATTERN,
    MixConfig,
    compute_mix_counts,
    mix_documents,
)
from orderweir.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    prose,
    uses_python_udf,
    stored,
    with_conflicting_columns,
)
from tests.support import records, rows


def redistribute_targets(sizes, weights, budget, max_repeats):
    targets, remaining_budget, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        capped = {
            s
            for s in uncapped
            if budget_per_weight * weights[s] > max_repeats * sizes[s]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def assert_meets_targets(actual, texts_by_id):
    rows_by_source = defaultdict(list)
    for row in actual:
        assert row["size"] == len(
            re.findall(WORD_PATTERN, texts_by_id[row["doc_id"]] or "")
        )
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
        rows_by_source[row["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row["size"] for row in rows_by_source[source])
        for source in sorted_sources
    }
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    for source, target in redistribute_targets(sizes, weights, 1.5, 2).items():
        source_rows = rows_by_source[source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        error = abs(sum(row["taken"] for row in source_rows) - target)
        assert error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_sample_meets_targets_without_python_udfs(spark, sample_dir):
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")
    }
    result_df = source_mix(spark, sample_dir)
    actual = records(result_df)
    assert len(actual) == len(texts_by_id) and not uses_python_udf(result_df)
    assert_meets_targets(actual, texts_by_id)


def test_meets_targets_with_skewed_source_and_edge_cases(spark):
    data = [(n, "a b\tc\n" * (1 + n % 3), "hot") for n in range(20_000)]
    data += [(-1, None, "blank"), (-2, "", "blank"), (-3, "x y z", None)]
    data += [(-4, prose(100_000, 1), "Long"), (None, "no id", "é")]
    docs_df = with_conflicting_columns(
        documents(spark, data), "size", "draw", "target", "id"
    )
    actual = records(compute_mix_counts(docs_df, MixConfig((5, 2, 1)), [1.5]))
    assert len(actual) == len(data)
    assert_meets_targets(actual, {doc_id: text for doc_id, text, _ in data})


def test_assigns_weights_round_robin_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [None, "", "\uffee", "\U0001f600", *(f"site-{n}" for n in range(3000))]
    data = [(n, "word " * (n * n % 41), sources[n % len(sources)]) for n in range(7000)]
    actual = records(
        compute_mix_counts(documents(session, data), MixConfig((5, 2, 1)), [1.5])
    )
    assert len(actual) == len(data)
    assert_meets_targets(actual, {doc_id: text for doc_id, text, _ in data})


def test_smaller_budgets_yield_subsets_and_unweighted_sources_are_excluded(spark):
    docs_df = documents(
        spark, [(n, prose(5 + n % 7, n), "abc"[n % 3]) for n in range(600)]
    )
    copies_by_id = defaultdict(list)
    counts_df = compute_mix_counts(
        docs_df, MixConfig({"a": 3, "b": 1}), [0.1, 0.5, 1.0, 9.0]
    )
    for doc_id, _, count in rows(counts_df, "doc_id", "budget", "copies"):
        copies_by_id[doc_id].append(count)
    assert all(counts == sorted(counts) for counts in copies_by_id.values())
    assert all(
        counts[-1] == (0 if n % 3 == 2 else 2) for n, counts in copies_by_id.items()
    )


def test_mix_matches_copy_counts_regardless_of_partitioning(spark):
    data = [(n % 90, prose(9, n % 90), "abc"[n % 3]) for n in range(100)]
    docs_df = with_conflicting_columns(documents(spark, data), "rule", "epochs")
    config = MixConfig((5, 2, 1))
    expected = Counter()
    for doc_id, copies in rows(
        compute_mix_counts(docs_df, config, [1.2]), "doc_id", "copies"
    ):
        expected[doc_id] += copies
    mixed_df = mix_documents(docs_df.repartition(7), config, 1.2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == expected


def test_empty_input_returns_no_rows(spark):
    assert compute_mix_counts(documents(spark, []), MixConfig((1,)), [1.5]).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
