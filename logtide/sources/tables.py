"""Readers for the Parquet tables the jobs start from.

Every table lives in one folder as ``<name>.parquet``. Readers select the
columns a job needs right at the scan, so Parquet reads only those columns
and filters placed after them reach the scan as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "access_lines", "log_messages", "isp_replies", "location_replies", "ip_ranges", "cities",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One table of ``tables_dir``, projected on ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: source, byte_offset, line."""
    return read_table(spark, tables_dir, "access_lines", "source", "byte_offset", "line")


def ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


def isp_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "isp_replies", "ip", "requested_at", "http_status", "body")


def location_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "location_replies", "ip", "requested_at", "http_status", "body")
