"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweir.operators.documents import BULK_SIZE
from orderweir.operators.fields import FieldMapping
from orderweir.operators.orders import ORDER_FIELDS
from orderweir.operators.steps import UserSteps
from orderweir.sinks.bulk import BulkSink
from orderweir.sinks.order_tables import ORDER_BY, open_order_table
from orderweir.sinks.senders import HttpSender, RecordingSender
from orderweir.sources import Archive, Broker, MessageSource
from orderweir.sources.subscription import (
    StartPosition,
    filter_by_topic,
    get_saved_start_position,
)
from orderweir.storage import qualify_path
from orderweir.streaming.monitor import progress_log, run_monitored
from orderweir.streaming.runner import DRAIN, run_with_restarts
from orderweir.tables import KeyedTable


def required_option(description: str) -> dict:
    """Return the argparse settings for a required option."""
    return {"required": True, "help": description}


def _parse_start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else json.loads(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


KEY_VALUE_SETTINGS = {
    "action": "append",
    "default": [],
    "type": _parse_key_value,
    "metavar": "NAME=VALUE",
}

STREAM_OPTIONS = {
    "--brokers": {"help": "comma-separated Kafka servers to read from"},
    "--archive": {"help": "Parquet file or folder of messages to read from instead"},
    "--topics": required_option("regular expression for whole topic names"),
    "--start": {
        "type": _parse_start_position,
        "help": 'earliest, latest or {"topic": {"partition": offset}}, for the first start '
        "(default: latest on a broker, earliest on an archive)",
    },
    "--start-table": {
        "help": "Parquet table of saved offsets to use in place of --start"
    },
    "--consumer": {
        "help": "whose offsets to take, if --start-table holds those of several"
    },
    "--checkpoint": required_option("shared folder that the stream resumes from"),
    "--name": {"help": "name of the stream"},
    "--trigger": {
        "help": f"an interval such as '2 seconds', or {DRAIN} to stop when caught up"
    },
    "--batch-limit": {
        "type": int,
        "help": "offsets (broker) or files (archive) per micro-batch",
    },
    "--broker-option": {
        **KEY_VALUE_SETTINGS,
        "help": "a further option of the Kafka connector",
    },
    "--progress-log": {"help": "table for the report of each micro-batch"},
    "--restarts": {
        "type": int,
        "default": 1,
        "help": "how often to start again after a failure",
    },
}

BAD_ID_OPTIONS = {
    "--on-bad-id": {
        "choices": ["fail", "drop"],
        "default": "fail",
        "help": "what a customer id that is no integer does (default: fail)",
    }
}

FALLBACK_FIELD_OPTIONS = {
    "--stand-in": {
        **KEY_VALUE_SETTINGS,
        "help": "a field, and a JSON key to read it from where it is null",
    }
}

STEP_OPTIONS = {
    **FALLBACK_FIELD_OPTIONS,
    "--stage": {
        **KEY_VALUE_SETTINGS,
        "help": "a name and its SQL, which reads `fields` or an earlier stage",
    },
}

TABLE_OPTIONS = {
    "--table": required_option("folder of the table"),
    "--key": {"choices": ["customerId", "orderId"], "default": "customerId"},
    "--precedence": {"choices": list(ORDER_BY), "default": "position"},
}

BULK_OPTIONS = {
    "--hosts": required_option("comma-separated search hosts, as name:port or URL"),
    "--bulk-log": required_option("folder for the result of every request"),
    "--bulk-size": {"type": int, "default": BULK_SIZE, "help": "actions per request"},
    "--timeout": {
        "type": float,
        "default": 1.0,
        "help": "seconds the cluster waits for a shard",
    },
    "--attempts": {
        "type": int,
        "default": 4,
        "help": "how often to try an action in one batch",
    },
    "--host-rest": {
        "type": float,
        "default": BulkSink.host_rest_seconds,
        "help": "seconds before a host that was down is tried again",
    },
    "--header": {**KEY_VALUE_SETTINGS, "help": "a further HTTP header"},
    "--dry-run": {
        "metavar": "FOLDER",
        "help": "keep the requests here instead of sending them",
    },
}


def build_source(spark: SparkSession, args: Namespace) -> MessageSource:
    """Build the message source configured by `STREAM_OPTIONS`."""
    start_position = args.start
    if args.start_table:
        saved_offsets = filter_by_topic(
            spark.read.parquet(args.start_table), args.topics
        )
        start_position = (
            get_saved_start_position(saved_offsets, args.consumer) or "earliest"
        )
    if args.archive:
        return Archive(
            args.archive, args.topics, start_position or "earliest", args.batch_limit
        )
    return Broker(
        args.brokers,
        args.topics,
        start_position or "latest",
        offsets_per_batch=args.batch_limit,
        options=dict(args.broker_option),
    )


def build_field_mapping(args: Namespace) -> FieldMapping:
    """Build the field mapping configured by `FALLBACK_FIELD_OPTIONS`."""
    mapping = {name: [name] for name in ORDER_FIELDS}
    for name, fallback_key in args.stand_in:
        if name not in mapping:
            raise SystemExit(f"{name} is not one of the fields {', '.join(mapping)}")
        mapping[name].append(fallback_key)
    return mapping


def build_user_steps(args: Namespace) -> UserSteps:
    """Build the user-defined steps configured by `STEP_OPTIONS`."""
    return UserSteps(build_field_mapping(args), args.stage)


def build_order_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    """Open the order table configured by `TABLE_OPTIONS`."""
    return open_order_table(spark, args.table, args.key, args.precedence)


def build_bulk_sink(spark: SparkSession, args: Namespace) -> BulkSink:
    """Build the bulk sink configured by `BULK_OPTIONS`."""
    if args.dry_run:
        sender = RecordingSender(qualify_path(spark, args.dry_run))
    else:
        sender = HttpSender(dict(args.header))
    retry_settings = {"attempts": args.attempts, "host_rest_seconds": args.host_rest}
    return BulkSink(
        args.hosts,
        args.bulk_log,
        args.bulk_size,
        args.timeout,
        sender,
        **retry_settings,
    )


def run_stream(
    spark: SparkSession, args: Namespace, job: Callable[..., StreamingQuery]
) -> None:
    """Run a streaming job as configured by `STREAM_OPTIONS`, passing it the checkpoint location."""
    overrides = {
        name: value for name in ("name", "trigger") if (value := getattr(args, name))
    }
    start_query = partial(job, args.checkpoint, **overrides)

    def run_query() -> None:
        if args.progress_log:
            run_monitored(start_query, progress_log(spark, args.progress_log))
        else:
            start_query().awaitTermination()

    run_with_restarts(run_query, args.restarts)
