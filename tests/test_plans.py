"""Tests for physical plan properties that affect scalability."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from orderweir.analysis import (
    coverage,
    feed,
    index,
    models,
    runs,
    sketches,
    traffic,
    writes,
)
from orderweir.operators.documents import build_bulk_requests
from orderweir.operators.orders import get_latest_orders, build_order_records
from orderweir.operators.reports import offset_ranges
from orderweir.plans.index import RESTORE_POINTS
from orderweir.sources.catalog import (
    BULK_RESPONSES,
    INDEX_DOCUMENTS,
    MESSAGES,
    PROGRESS_REPORTS,
)
from tests.support import make_df, make_order, report, rows


def executed_plan(result):
    """Run the query and return its final physical plan, in which reused shuffles appear once."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(autouse=True)
def whole_scan_details(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_order_records_need_no_shuffle_and_latest_orders_need_one(spark, awkward_dir):
    messages = MESSAGES.load(spark, awkward_dir)
    assert (
        count_shuffles(executed_plan(build_order_records(messages, on_bad_id="drop")))
        == 0
    )
    plan = executed_plan(get_latest_orders(messages))
    assert count_shuffles(plan) == 1 and "partial_max_by" in plan
    assert "PushedFilters: [IsNotNull(msg_value)]" in plan and "msg_key" not in plan


def test_single_small_file_is_loaded_without_shuffle(spark, sample_dir):
    assert count_shuffles(executed_plan(MESSAGES.load(spark, sample_dir))) == 0


def test_timestamp_filter_is_pushed_down(spark, awkward_dir):
    plan = executed_plan(
        index.index_as_of(MESSAGES.load(spark, awkward_dir), RESTORE_POINTS)
    )
    assert "LessThan(msg_ts" in plan


@pytest.mark.parametrize("analysis", [feed.offset_gaps, feed.late_messages])
def test_offset_reports_prune_payload_column(spark, awkward_dir, analysis):
    plan = executed_plan(analysis(MESSAGES.load(spark, awkward_dir)))
    assert plan.count("FileScan") == 1 and "msg_value" not in plan


def test_split_ranges_are_not_broadcast_even_for_small_tables(spark, awkward_dir):
    inputs = [table.load(spark, awkward_dir) for table in (MESSAGES, PROGRESS_REPORTS)]
    plan = executed_plan(coverage.order_latency(*inputs))
    assert re.search(r"SortMergeJoin .*LeftOuter, .*_first", plan)


def order_bulks(messages):
    return build_bulk_requests(build_order_records(messages, on_bad_id="drop"), "index")


# Maps each tuple of input tables to the analyses that take them as arguments.
ANALYSES = {
    (MESSAGES,): [
        feed.customer_id_spellings,
        feed.stage_funnel,
        feed.partition_skew,
        feed.payload_schema_drift,
        index.document_history,
        index.stale_documents,
        index.tombstoned_documents,
        index.split_customers,
        index.linked_customers,
        traffic.traffic_anomalies,
        sketches.customer_sketches,
        sketches.hot_customers,
        order_bulks,
    ],
    (BULK_RESPONSES,): [
        writes.item_results,
        writes.audit_writes,
        writes.failure_summary,
        writes.latency_by_host,
        writes.rejected_documents,
    ],
    (PROGRESS_REPORTS,): [
        runs.progress_table,
        runs.phase_times,
        runs.slow_batch_streaks,
        runs.run_downtime,
        runs.replayed_offsets,
        models.batch_duration_model,
        offset_ranges,
    ],
    (MESSAGES, INDEX_DOCUMENTS): [index.index_drift],
    (MESSAGES, PROGRESS_REPORTS): [coverage.order_latency, coverage.skipped_orders],
    (MESSAGES, PROGRESS_REPORTS, BULK_RESPONSES): [coverage.reconcile_batch_writes],
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plans of intermediate tables written during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "tables, analysis",
    [(tables, analysis) for tables in ANALYSES for analysis in ANALYSES[tables]],
)
def test_json_is_scanned_and_parsed_once(
    spark, awkward_dir, written_plans, tables, analysis
):
    result = analysis(*[table.load(spark, awkward_dir) for table in tables])
    plan = "".join([*written_plans, executed_plan(result)])
    json_scans = re.findall(
        r"ReadSchema: \S*\b(msg_value|response|report|doc_body):", plan
    )
    assert len(json_scans) == len(tables)
    assert len(re.findall(r"json_tuple\(|from_json\(|parseJson\(", plan)) == len(tables)
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan)


def test_consumed_order_text_is_not_materialized_or_shuffled(spark, monkeypatch):
    monkeypatch.setattr(coverage, "materialize", Mock(wraps=coverage.materialize))
    messages = make_df(
        spark, [make_order(n, n % 2, "covered" if n < 5 else "lost") for n in range(6)]
    )
    result = coverage.skipped_orders(
        messages, make_df(spark, [report(0, 0, 5)], "progress_reports")
    )
    assert rows(result, "order_id", "is_current") == [("lost", True)]

    materialized_dfs = [call.args[0] for call in coverage.materialize.call_args_list]
    assert "covered" not in str([df.collect() for df in materialized_dfs])
    [parse_plan] = [
        plan for plan in map(executed_plan, materialized_dfs) if "json_tuple" in plan
    ]
    assert count_shuffles(parse_plan) == 1 and re.search(
        r"Exchange .*\n.*partial_max", parse_plan
    )
