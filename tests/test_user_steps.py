"""Tests for user-defined mapping, SQL and code steps in streaming jobs."""

import pytest
from pyspark.errors import StreamingQueryException

from orderweir.operators.orders import RECORD_FIELD_NAMES
from orderweir.operators.steps import UserSteps
from orderweir.plans import ingestion
from orderweir.sinks.bulk import create_dry_run_sink
from orderweir.sinks.order_tables import open_order_table
from orderweir.sources import Archive
from orderweir.streaming.indexing import start_indexing
from orderweir.streaming.ingest import start_ingest
from orderweir.streaming.runner import DRAIN
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    delete_last_commit,
    make_df,
    make_order,
)


def test_table_and_index_match_reingestion_sql(spark, tmp_path, awkward_dir):
    source = Archive(f"{awkward_dir}/order_messages.parquet", files_per_batch=1)
    table = open_order_table(spark, f"{tmp_path}/table")
    sink = create_dry_run_sink(str(tmp_path))
    options = {"steps": ingestion.RECOVERING_STEPS, "table": table, "trigger": DRAIN}
    for _ in range(2):
        start_indexing(
            spark, source, sink, "i", f"{tmp_path}/cp", **options
        ).awaitTermination()
        delete_last_commit(tmp_path / "cp")

    table_df = table.with_columns("recovered boolean").read()
    for df in (
        table_df,
        ingestion.read_recorded_orders(spark, sink.sender, "recovered boolean"),
    ):
        orders_df = df.select(*RECORD_FIELD_NAMES.values(), "recovered")
        assert_matches_sql(
            orders_df, awkward_dir, ingestion.REINGEST_RENAMED_FIELDS_SQL
        )


def test_sql_step_error_propagates_before_any_write(spark, tmp_path):
    source = Archive(append_parquet_file(tmp_path / "in", [make_order(0, 1, "A")]))
    table = open_order_table(spark, f"{tmp_path}/table")
    steps = UserSteps(
        sql=[("priced", "SELECT *, 1 DIV msg_offset AS price FROM fields")]
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        start_ingest(
            source, table, f"{tmp_path}/cp", steps=steps, trigger=DRAIN
        ).awaitTermination()
    assert not table.exists()


def test_rejects_steps_that_drop_offset_column(spark):
    steps = UserSteps(sql=[("bare", "SELECT * EXCEPT (msg_offset) FROM fields")])
    with pytest.raises(ValueError, match="msg_offset"):
        steps.records(make_df(spark, []), "drop")
