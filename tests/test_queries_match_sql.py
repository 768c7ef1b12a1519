"""Compare built-in queries with their reference SQL on sample, edge-case and empty datasets."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from orderweir.plans.listing import discover_queries
from tests.support import assert_matches_sql, rows, run_sql

# SQL cannot reproduce these columns: they depend on the clock, partitioning or serialization.
IGNORED_COLUMNS = {
    "ingest_orders": ["packetProcessingTime"],
    "transform_partitions": ["packetProcessingTime"],
    "row_sink": ["batch_id", "task_id"],
    "index_typed_table": ["body"],
}

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def on_all_tables(spark, sample_dir, awkward_dir, empty_dir):
    """Yield a function that runs a check on all three datasets in concurrent Spark sessions."""
    data_dirs = [sample_dir, awkward_dir, empty_dir]
    sessions = [spark.newSession() for _ in data_dirs]
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        yield lambda check: list(pool.map(check, sessions, data_dirs))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(on_all_tables, name):
    def check(session, data_dir):
        assert session.conf.get("spark.sql.session.timeZone") != "UTC"
        result = QUERIES[name](session, data_dir)
        assert_matches_sql(result, data_dir, SQL[name], IGNORED_COLUMNS.get(name, ()))

    on_all_tables(check)


@pytest.mark.parametrize("name", SQL)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, SQL[name]).num_rows > 0


@pytest.mark.parametrize("name", ["ingest_orders", "transform_partitions"])
def test_processing_time_is_current_time_in_gmt(spark, awkward_dir, name):
    before = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    timestamps = set(rows(QUERIES[name](spark, awkward_dir), "packetProcessingTime"))
    assert timestamps
    for (text,) in timestamps:
        assert re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{0,2}[1-9])?Z\[GMT]", text)
        timestamp = datetime.fromisoformat(text.removesuffix("[GMT]"))
        assert before <= timestamp <= datetime.now(timezone.utc)
