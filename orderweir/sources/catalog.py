"""Input table schemas and their Parquet readers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderweir import storage

# Default micro-batch size per core. Limits how much data is reprocessed after a failure.
BATCH_BYTES_PER_CORE = 1 << 30


@dataclass(frozen=True)
class InputTable:
    """Definition of a Parquet input table: its default name and schema.

    `folder_columns` are partition columns, which may be stored in directory names instead of
    in the data files.
    """

    name: str
    schema: str
    folder_columns: tuple[str, ...] = ()

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under `data_dir`."""
        return table_path(data_dir, self.name)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from `data_dir`."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory with the declared schema. Raise if a column is missing."""
        schema = self._checked_schema(spark, path)
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a single file or a directory, including files added later.

        Each micro-batch reads up to `files_per_batch` files, or up to 1 GiB per core by default.
        """
        schema = self._checked_schema(spark, path)
        if storage.is_file(spark, path):
            # Spark only streams directories and globs, so match the single file with a glob.
            parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        # Spark returns partition columns last, but only discovers them if files exist at startup.
        data_fields = [
            field for field in schema if field.name not in self.folder_columns
        ]
        read_schema = StructType(
            [*data_fields, *(schema[name] for name in self.folder_columns)]
        )
        # By default Spark ignores a new file whose modification time is over a week old.
        reader = spark.readStream.schema(read_schema).option("maxFileAge", "36500d")
        if files_per_batch is None:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).select(*schema.names)

    def _checked_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the declared schema after validating that `path` has all of its columns.

        Spark would fill a missing column with nulls, which would be mistaken for tombstones.
        """
        schema = StructType.fromDDL(self.schema)
        try:
            actual_columns = spark.read.parquet(path).columns
        except AnalysisException as error:
            # An empty directory has no schema to validate yet.
            if "Unable to infer schema" in str(error):
                return schema
            raise
        missing_columns = [name for name in schema.names if name not in actual_columns]
        if missing_columns:
            raise ValueError(
                f"{path} lacks columns of {self.name}: {', '.join(missing_columns)}"
            )
        return schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


MESSAGES = InputTable(
    "order_messages",
    "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int",
    folder_columns=("topic",),
)
OUTLET_MESSAGES = replace(MESSAGES, name="outlet_messages")
START_OFFSETS = InputTable(
    "start_offsets",
    "topic string, partition_id int, start_offset bigint, saved_ts timestamp",
)
INDEX_DOCUMENTS = InputTable(
    "index_documents",
    "doc_id string, routing string, doc_version bigint, doc_body string",
)
BULK_RESPONSES = InputTable(
    "bulk_responses",
    "bulk_id bigint, run_id string, batch_id bigint, attempt int, host string, "
    "sent_ts timestamp, action_count int, request_bytes bigint, http_status int, "
    "response string, io_error string",
    folder_columns=("run_id", "batch_id", "attempt"),
)
PROGRESS_REPORTS = InputTable(
    "progress_reports",
    "run_id string, batch_id bigint, trigger_ts timestamp, query_name string, report string",
)
