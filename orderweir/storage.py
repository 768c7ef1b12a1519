"""Utilities for the cluster's shared file system, using Spark's Hadoop configuration."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderweir.session import is_local


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory or glob."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_merged_schema(spark: SparkSession, folders: Sequence[str]) -> StructType:
    """Return the merged schema of all Parquet files under `folders` (empty if there are none)."""
    try:
        return spark.read.parquet(
            *folders, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except AnalysisException as error:
        if "Unable to infer schema" in str(error):
            return StructType()
        raise


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without one is given a temporary folder. A cluster session is refused,
    because files on one machine's disk are invisible to the others and are lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderweir-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/orderweir/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back.

    This truncates lineage, and the result survives executor loss. The temporary directory
    created here is deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, purpose)
    rows.write.parquet(temp_dir)
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(temp_dir)
