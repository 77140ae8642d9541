"""Scans of the input tables, always with an explicit schema.

A table is addressed either by a folder holding ``<name>.parquet`` or by a
catalog name. Column pruning and filter pushdown happen in the Parquet scan
because every job selects what it needs before any action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horizonlog.schema import LOG_FILE_LINE_SCHEMA, RAW_LINE_ITEM_SCHEMA, RUN_REQUEST_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line items with business values as text, never inferred."""
    return spark.read.schema(RAW_LINE_ITEM_SCHEMA).parquet(table_path(tables_dir, "line_items"))


def read_log_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of published customer-log files (path, line number, text)."""
    return spark.read.schema(LOG_FILE_LINE_SCHEMA).parquet(table_path(tables_dir, "log_file_lines"))


def read_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested snapshot runs."""
    return spark.read.schema(RUN_REQUEST_SCHEMA).parquet(table_path(tables_dir, "run_requests"))


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """A line-item source by catalog name or by Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.schema(RAW_LINE_ITEM_SCHEMA).parquet(source)
    return spark.table(source)
