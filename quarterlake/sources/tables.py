"""Readers for the tables a data set folder holds as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RELEASE_MEMBERS = "release_members"
RELEASE_LINES = "release_lines"
# A release of the same form whose members are thousands of columns wide.
WIDE_MEMBERS = "wide_members"
WIDE_LINES = "wide_lines"
BANK_PANEL = "bank_panel"
FTS_BATCHES = "fts_batches"
LOAD_REQUESTS = "load_requests"
MERGERS = "mergers"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BANK_PANEL)
