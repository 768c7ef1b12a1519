"""Predefined queries over a directory of Parquet tables, each a function of `(spark, data_dir)`.

They wire the sources, jobs and analyses together with fixed settings. Any output is written to a
new directory under `spark.checkpoint.dir`. A query's matching `_SQL` constant is its reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
