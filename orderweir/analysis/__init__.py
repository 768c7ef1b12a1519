"""Analytical queries on the feed, the index and past runs. Each takes DataFrames and returns one.

Functions that reuse a parsed input are eager: calling one triggers a job that materializes the
input under `spark.checkpoint.dir` for the lifetime of the application.
"""
