"""The keyed log table: typed requests in Parquet, partitioned by load and day.

Log files and broker messages share it. A line of a file is known by its file
and byte offset, a message by ``<topic>/<partition>`` and its offset, in the same
two columns; ``msg_ts``, the broker's time, tells messages from lines.

The table is registered in the session catalog over a folder, so that SQL
can query it by name and Spark prunes partitions by ``log_date`` or
``load_id``. One day usually arrives as several loads, hence the ``load_id``
partition: reloading a load overwrites only the partitions of that load. Each
batch of a stream is a load too, so a batch that runs again replaces itself.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import logline, rowkey
from logtide.operators.parse import parse_access_log
from logtide.session import path_exists

LOG_TABLE_COLUMNS = [
    "source", "byte_offset", "row_key", "ip", "ident", "auth_user", "time_text", "utc_offset",
    "method", "resource", "protocol", "status", "bytes", "n_fields", "ts", "local_ts",
    "well_formed", "log_date",
]

#: Columns as stored: those above and the broker's time of a message.
STORED_COLUMNS = [*LOG_TABLE_COLUMNS[:-1], "msg_ts", "log_date"]

LOG_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  source STRING, byte_offset BIGINT, row_key STRING, ip STRING, ident STRING,
  auth_user STRING, time_text STRING, utc_offset STRING, method STRING, resource STRING,
  protocol STRING, status INT, bytes BIGINT, n_fields INT, ts TIMESTAMP,
  local_ts TIMESTAMP_NTZ, well_formed BOOLEAN, msg_ts TIMESTAMP, load_id STRING, log_date DATE
) USING parquet
PARTITIONED BY (load_id, log_date)
LOCATION '{location}'
"""

_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
_SAFE_LOAD = re.compile(r"^[A-Za-z0-9_.:-]+$")


def _check(value: str, pattern: re.Pattern, what: str) -> str:
    if not pattern.match(value):
        raise ValueError(f"unsupported {what}: {value!r}")
    return value


def checked_table(name: str) -> str:
    """The table name, if it can stand in SQL text."""
    return _check(name, _SAFE_NAME, "table name")


def checked_load_id(load_id: str) -> str:
    """The load id, if it can stand in SQL text and in a folder name."""
    return _check(load_id, _SAFE_LOAD, "load id")


def keyed_log_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines (with source and byte_offset) plus row_key and log_date."""
    key = rowkey.row_key(
        rowkey.line_identity_hash(F.col("source"), F.col("byte_offset")), F.col("ip"), F.col("ts")
    )
    msg_ts = F.col("msg_ts") if "msg_ts" in parsed.columns else F.lit(None).cast("timestamp")
    return parsed.withColumns(
        {"row_key": key, "log_date": logline.log_date(F.col("local_ts")), "msg_ts": msg_ts}
    ).select(*STORED_COLUMNS)


def register_log_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Creates the catalog table over ``location`` if absent and finds its partitions."""
    checked_table(table)
    if "'" in location:
        raise ValueError("location must not contain quotes")
    if spark.catalog.tableExists(table):
        current = table_location(spark, table)
        if current and current.rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            raise ValueError(f"table {table} already lives at {current}, not at {location}")
    spark.sql(LOG_TABLE_DDL.format(table=table, location=location))
    if "msg_ts" not in spark.table(table).columns:  # a table from before it held messages
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (msg_ts TIMESTAMP)")
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a catalog table, or None when the catalog does not say."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def store_load(spark: SparkSession, rows: DataFrame, table: str, load_id: str, only_written_days: bool = False) -> None:
    """Replaces load ``load_id`` of the log table with keyed rows; other loads stay.

    A stream's batch always has the same days, so ``only_written_days`` replaces just
    those. Such a write keeps its files apart until it ends and thus does not get in the
    way of another load of the same table.
    """
    checked_load_id(load_id)
    view = f"logtide_load_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "DYNAMIC" if only_written_days else "STATIC")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = '{load_id}', log_date) "
            f"SELECT {', '.join(STORED_COLUMNS)} FROM {view}"
        )
    finally:
        spark.conf.set(mode_key, previous)
        spark.catalog.dropTempView(view)


def bulk_load(
    spark: SparkSession, lines: DataFrame, table: str, location: str, load_id: str
) -> DataFrame:
    """Parses ``lines`` and replaces load ``load_id`` of the log table with them.

    Every distinct (source, byte_offset) becomes one row, malformed lines
    included. The rows are rebalanced by day (adaptive execution splits a
    heavy day) and written with an INSERT OVERWRITE of the static partition
    ``load_id``: Spark replaces exactly that load's partitions and leaves
    other loads alone. Returns the rows of the load as stored.
    """
    checked_load_id(load_id)
    register_log_table(spark, table, location)
    rows = keyed_log_rows(parse_access_log(lines)).hint("rebalance", "log_date")
    store_load(spark, rows.sortWithinPartitions("log_date", "ip"), table, load_id)
    return scan_log_table(spark, table, load_id=load_id)


def load_ids(spark: SparkSession, table: str) -> list[str]:
    """The loads that the log table holds, from its partitions in the catalog."""
    if not spark.catalog.tableExists(table):
        return []
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    loads = parts.select(F.regexp_extract("partition", "^load_id=([^/]*)/", 1).alias("load_id")).distinct()
    return sorted(unquote(r.load_id) for r in loads.collect())


def scan_log_table(
    spark: SparkSession, table: str, columns: list[str] | None = None, load_id: str | None = None
) -> DataFrame:
    """Rows of the registered log table, optionally one load, pruned to ``columns``."""
    df = spark.table(table)
    if load_id is not None:
        df = df.where(F.col("load_id") == load_id)
    cols = columns or [*LOG_TABLE_COLUMNS, "load_id"]
    return df.select(*cols)

