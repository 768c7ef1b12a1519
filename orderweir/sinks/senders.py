"""Bulk request transports: send over HTTP, or record to files for a dry run."""

from __future__ import annotations

import http.client
import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import urlsplit

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, split, struct, transform

from orderweir import storage
from orderweir.operators.keyed import latest_per_key
from orderweir.sinks.worker_files import JsonLinesFile

# Takes a host, a request body and a timeout in seconds. Returns the HTTP status and the response
# body, or raises OSError if no response was received.
Send = Callable[[str, bytes, float], tuple[int, str]]


class Sender(Protocol):
    """Picklable transport for bulk requests."""

    def connect(self) -> AbstractContextManager[Send]:
        """Called once per task; the task sends all its requests inside the context."""


@dataclass(frozen=True)
class HttpSender:
    """Posts to the `_bulk` endpoint of Elasticsearch or OpenSearch, reusing its connections.

    A host is `name:port` or a URL. The sink's timeout is the server-side limit on waiting for
    shards; `socket_timeout` is the client-side limit on waiting for the cluster.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    socket_timeout: float = 30.0

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Open connections lazily and close them at the end of the task."""
        connections: dict[str, http.client.HTTPConnection] = {}
        headers = {"Content-Type": "application/x-ndjson", **self.headers}

        def send(host: str, request: bytes, timeout: float) -> tuple[int, str]:
            url = urlsplit(host if "://" in host else f"http://{host}")
            if host not in connections:
                is_https = url.scheme == "https"
                conn_cls = (
                    http.client.HTTPSConnection
                    if is_https
                    else http.client.HTTPConnection
                )
                connections[host] = conn_cls(
                    url.hostname, url.port, timeout=self.socket_timeout
                )
            endpoint = f"{url.path.rstrip('/')}/_bulk?timeout={round(timeout * 1000)}ms"
            try:
                connections[host].request("POST", endpoint, request, headers)
                response = connections[host].getresponse()
                return response.status, response.read().decode(errors="replace")
            except (OSError, http.client.HTTPException) as error:
                connections.pop(host).close()
                raise OSError(f"{type(error).__name__}: {error}") from error

        try:
            yield send
        finally:
            for connection in connections.values():
                connection.close()


@dataclass(frozen=True)
class RecordingSender:
    """Dry-run sender that records requests in a shared directory and accepts every item.

    Use a separate directory for each stream or batch job.
    """

    folder: str

    def answer(self, metadata: Mapping[str, str]) -> Mapping[str, Any]:
        """Return the simulated result for one action. An `error` key marks it as rejected."""
        return {"status": 200, "result": "updated"}

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Record this task's requests in one file."""
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId") or 0)

        def send(host: str, request: bytes, timeout: float) -> tuple[int, str]:
            body = request.decode()
            action_metadata = [
                json.loads(line)["index"] for line in body.split("\n")[:-1:2]
            ]
            results = [
                {**metadata, **self.answer(metadata)} for metadata in action_metadata
            ]
            accepted = ["error" not in result for result in results]
            request_info = {
                "batch_id": batch_id,
                "sent_ns": time.time_ns(),
                "host": host,
            }
            request_log.add({**request_info, "request": body, "accepted": accepted})
            items = [{"index": result} for result in results]
            return 200, json.dumps(
                {"took": 0, "errors": not all(accepted), "items": items}
            )

        with closing(
            JsonLinesFile(f"{self.folder}/{uuid.uuid4().hex}.json")
        ) as request_log:
            yield send

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return one row per recorded request."""
        schema = "batch_id bigint, sent_ns bigint, host string, request string, accepted array<boolean>"
        if not storage.exists(spark, self.folder):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(self.folder, mode="FAILFAST")

    def actions(self, spark: SparkSession) -> DataFrame:
        """Return one row per recorded action, with its send time and `accepted` flag."""
        lines = col("lines")
        action_structs = transform(
            "accepted",
            lambda accepted, i: struct(
                i.alias("item_no"),
                accepted.alias("accepted"),
                lines[2 * i].alias("header"),
                lines[2 * i + 1].alias("body"),
            ),
        )
        header_schema = "index struct<_index: string, _id: string, routing: string>"
        return (
            self.requests(spark)
            .withColumn("lines", split("request", "\n"))
            .select("batch_id", "sent_ns", inline(action_structs))
            .withColumn("target", from_json("header", header_schema)["index"])
            .select(
                *["batch_id", "sent_ns", "item_no", "accepted"],
                col("target._index").alias("index_name"),
                col("target._id").alias("doc_id"),
                "target.routing",
                "body",
            )
        )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the final state of each document after applying accepted actions in send order."""
        order_by = ["batch_id", "sent_ns", "item_no"]
        accepted_df = self.actions(spark).filter("accepted").drop("accepted")
        return latest_per_key(accepted_df, ["index_name", "doc_id"], order_by).drop(
            *order_by
        )
