"""CLI command handlers and their options. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from orderweir.cli.options import (
    BAD_ID_OPTIONS,
    BULK_OPTIONS,
    FALLBACK_FIELD_OPTIONS,
    STEP_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTIONS,
    build_bulk_sink,
    build_field_mapping,
    required_option,
    run_stream,
    build_source,
    build_user_steps,
    build_order_table,
)
from orderweir.jobs import repair
from orderweir.jobs.backfill import backfill, reingest
from orderweir.jobs.indexing import reindex
from orderweir.jobs.retention import RETENTION, expire_messages
from orderweir.operators.orders import RECORD_COLUMNS, build_order_records
from orderweir.plans.listing import discover_queries
from orderweir.sinks.console import ConsoleSink
from orderweir.sinks.order_tables import ORDER_BY, quarantine_table
from orderweir.sources import Archive
from orderweir.sources.catalog import (
    BULK_RESPONSES,
    INDEX_DOCUMENTS,
    MESSAGES,
    PROGRESS_REPORTS,
)
from orderweir.streaming import acks, bursts, ingest, metrics
from orderweir.streaming.archiving import start_archiving
from orderweir.streaming.indexing import start_indexing
from orderweir.streaming.monitor import progress_log
from orderweir.streaming.runner import start_stream

COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], dict]] = {}

# Tables that `derive` can maintain, as kind -> (table factory, streaming job).
DERIVED_TABLES = {
    "distinct-orders": (ingest.distinct_order_table, ingest.start_order_dedup),
    "hourly-counts": (metrics.hourly_table, metrics.start_hourly_counts),
    "reject-rates": (metrics.reject_rate_table, metrics.start_reject_rates),
    "bursts": (bursts.burst_table, bursts.start_bursts),
}
OTHER_TABLES = {
    **{kind: open_table for kind, (open_table, _) in DERIVED_TABLES.items()},
    "acks": acks.ack_table,
    "quarantine": quarantine_table,
    "progress-log": progress_log,
}

_ARCHIVE_OPTIONS = {"--archive": required_option("Parquet file or folder of messages")}
_BULK_LOG_OPTIONS = {"--bulk-log": required_option("log of past requests")}
_INDEX_OPTIONS = {"--index": required_option("name of the search index")}
_ACTION_OUTPUT_OPTIONS = _INDEX_OPTIONS | {
    "--actions": required_option("new folder for the index actions")
}


def _register_command(name: str, options: dict) -> Callable:
    def register(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "ingest",
    STREAM_OPTIONS
    | TABLE_OPTIONS
    | STEP_OPTIONS
    | BAD_ID_OPTIONS
    | {"--quarantine": {"help": "table for rejected messages"}},
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream orders into a keyed table."""
    source = build_source(spark, args)
    table = build_order_table(spark, args)
    steps = build_user_steps(args)
    if args.quarantine and steps.sql:
        raise SystemExit(
            "a quarantine cannot hold what a --stage drops; give only one of them"
        )
    if args.quarantine:
        tables = table, quarantine_table(spark, args.quarantine)
        job = partial(
            ingest.start_ingest_with_quarantine, source, *tables, fields=steps.fields
        )
    else:
        job = partial(
            ingest.start_ingest, source, table, steps=steps, on_bad_id=args.on_bad_id
        )
    run_stream(spark, args, job)


@_register_command(
    "index",
    {
        **STREAM_OPTIONS,
        **BULK_OPTIONS,
        **STEP_OPTIONS,
        **BAD_ID_OPTIONS,
        **_INDEX_OPTIONS,
        "--doc-type": {"help": "mapping type, for clusters that still have them"},
        "--precedence": {
            "choices": list(ORDER_BY),
            "help": "default: arrival on a broker, position on an archive",
        },
    },
)
def _index(spark: SparkSession, args: Namespace) -> None:
    """Stream orders to a search index."""
    job = partial(
        start_indexing,
        spark,
        build_source(spark, args),
        build_bulk_sink(spark, args),
        args.index,
        steps=build_user_steps(args),
        precedence=args.precedence or ("arrival" if args.brokers else "position"),
        doc_type=args.doc_type,
        on_bad_id=args.on_bad_id,
    )
    run_stream(spark, args, job)


@_register_command(
    "console",
    STREAM_OPTIONS
    | BAD_ID_OPTIONS
    | {"--rows": {"type": int, "help": "default: all rows"}},
)
def _console(spark: SparkSession, args: Namespace) -> None:
    """Stream orders to the console."""
    messages = build_source(spark, args).stream(spark, args.checkpoint)
    records = build_order_records(messages, on_bad_id=args.on_bad_id).select(
        *RECORD_COLUMNS
    )
    run_stream(
        spark,
        args,
        partial(start_stream, records, ConsoleSink(args.rows), name="console"),
    )


@_register_command(
    "archive",
    STREAM_OPTIONS
    | {"--folder": required_option("folder of the archive to append to")},
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Stream raw messages into a Parquet archive."""
    run_stream(
        spark,
        args,
        partial(start_archiving, spark, build_source(spark, args), args.folder),
    )


@_register_command(
    "log",
    STREAM_OPTIONS
    | BAD_ID_OPTIONS
    | {"--folder": required_option("folder of orders to append to")},
)
def _log(spark: SparkSession, args: Namespace) -> None:
    """Stream every order into a folder divided by day."""
    source = build_source(spark, args)
    job = partial(
        ingest.start_order_log, spark, source, args.folder, on_bad_id=args.on_bad_id
    )
    run_stream(spark, args, job)


@_register_command(
    "acks", STREAM_OPTIONS | _BULK_LOG_OPTIONS | {"--table": TABLE_OPTIONS["--table"]}
)
def _acks(spark: SparkSession, args: Namespace) -> None:
    """Stream orders and the bulk log into a table of when each order was written."""
    table = acks.ack_table(spark, args.table)
    bulks = BULK_RESPONSES.stream(spark, args.bulk_log)
    job = partial(acks.start_write_acks, build_source(spark, args), table, bulks=bulks)
    run_stream(spark, args, job)


@_register_command(
    "derive",
    {"kind": {"choices": list(DERIVED_TABLES)}, "--table": TABLE_OPTIONS["--table"]}
    | STREAM_OPTIONS,
)
def _derive(spark: SparkSession, args: Namespace) -> None:
    """Stream orders into a table of distinct orders, counts, reject rates or bursts."""
    open_table, start_job = DERIVED_TABLES[args.kind]
    run_stream(
        spark,
        args,
        partial(start_job, build_source(spark, args), open_table(spark, args.table)),
    )


@_register_command(
    "backfill",
    _ARCHIVE_OPTIONS
    | {"--topics": {"help": "default: all"}}
    | TABLE_OPTIONS
    | BAD_ID_OPTIONS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a keyed table from an archive."""
    backfill(
        Archive(args.archive, args.topics),
        build_order_table(spark, args),
        on_bad_id=args.on_bad_id,
    )


@_register_command(
    "reingest",
    {"--quarantine": required_option("table of rejected messages")}
    | FALLBACK_FIELD_OPTIONS
    | TABLE_OPTIONS,
)
def _reingest(spark: SparkSession, args: Namespace) -> None:
    """Merge quarantined messages into a keyed table, reading renamed fields."""
    quarantined_messages = quarantine_table(spark, args.quarantine).read()
    reingest(
        quarantined_messages, build_order_table(spark, args), build_field_mapping(args)
    )


@_register_command(
    "expire",
    {
        **_ARCHIVE_OPTIONS,
        "--target": required_option("new folder for the smaller archive"),
        "--retention-days": {"type": float, "default": RETENTION.days},
        "--clock": {
            "type": datetime.fromisoformat,
            "help": "ISO time with a zone (default: now)",
        },
    },
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Copy an archive's recent messages, and the older ones that a backfill needs."""
    retention = timedelta(days=args.retention_days)
    expire_messages(spark, Archive(args.archive), args.target, retention, args.clock)


@_register_command(
    "compact",
    TABLE_OPTIONS
    | {"--kind": {"choices": list(OTHER_TABLES), "help": "default: orders"}},
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table and print the folders that it no longer needs."""
    table = (
        OTHER_TABLES[args.kind](spark, args.table)
        if args.kind
        else build_order_table(spark, args)
    )
    if not table.exists():
        raise SystemExit(f"there is no table at {args.table}")
    table.compact()
    for folder in table.superseded_folders():
        print(folder)


@_register_command(
    "reindex",
    {"--export": required_option("Parquet export of the old index")}
    | _ACTION_OUTPUT_OPTIONS,
)
def _reindex(spark: SparkSession, args: Namespace) -> None:
    """Prepare actions that copy an index; unusable documents go to a folder beside them."""
    documents = INDEX_DOCUMENTS.read(spark, args.export)
    reindex(
        documents, args.index, args.actions, f"{args.actions.rstrip('/')}-set-aside"
    )


@_register_command(
    "redrive", _ARCHIVE_OPTIONS | _BULK_LOG_OPTIONS | _ACTION_OUTPUT_OPTIONS
)
def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Prepare actions for the documents whose last write was rejected."""
    bulk_log = BULK_RESPONSES.read(spark, args.bulk_log)
    messages = MESSAGES.read(spark, args.archive)
    repair.redrive_failed_writes(bulk_log, messages, args.index, args.actions)


@_register_command(
    "recover",
    _ARCHIVE_OPTIONS
    | {"--reports": required_option("reports of past runs")}
    | _ACTION_OUTPUT_OPTIONS,
)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Prepare actions for the orders that past runs skipped."""
    reports = PROGRESS_REPORTS.read(spark, args.reports)
    messages = MESSAGES.read(spark, args.archive)
    repair.recover_skipped_orders(messages, reports, args.index, args.actions)


@_register_command(
    "send",
    {"--actions": required_option("Parquet table of index actions")} | BULK_OPTIONS,
)
def _send(spark: SparkSession, args: Namespace) -> None:
    """Send prepared index actions."""
    build_bulk_sink(spark, args).write(spark.read.parquet(args.actions))


@_register_command("queries", {})
def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


@_register_command(
    "query",
    {
        "query": {"choices": list(discover_queries()), "metavar": "QUERY"},
        "--data-dir": required_option("folder of the Parquet tables"),
        "--output": {
            "help": "new folder for the result (default: print its first rows)"
        },
    },
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
