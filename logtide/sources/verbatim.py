"""A keyed table of log lines as they stand: ten text columns, nothing cleaned or typed.

It keeps what the typed log table cannot, such as quotes, brackets and '-', so that a line
can be shown as it was logged. Each load is one partition, and loading again replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import logline, rowkey
from logtide.sources.logtable import checked_load_id, checked_table

VERBATIM_TABLE_COLUMNS = ["row_key", *logline.VERBATIM_COLUMNS, "n_fields"]

VERBATIM_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  row_key STRING, ip STRING, ident STRING, auth_user STRING, time_text STRING, utc_offset STRING, method STRING,
  resource STRING, protocol STRING, status STRING, bytes STRING, n_fields INT, load_id STRING
) USING parquet
PARTITIONED BY (load_id)
LOCATION '{location}'
"""


def verbatim_rows(lines: DataFrame) -> DataFrame:
    """``source``, ``line_number`` and ``line`` as keyed rows of untouched tokens.

    The key has the form of the log table's: address and instant are read as there.
    """
    parsed = {c: e for c, e in zip(logline.PARSED_COLUMNS, logline.parsed_fields(F.col("line")), strict=True)}
    identity = rowkey.line_identity_hash(F.col("source"), F.col("line_number"))
    key = rowkey.row_key(identity, parsed["ip"], parsed["ts"])
    return lines.select(key.alias("row_key"), *logline.verbatim_fields(F.col("line")))


def load_verbatim(spark: SparkSession, lines: DataFrame, table: str, location: str, load_id: str) -> DataFrame:
    """Replaces one load of the verbatim table with numbered lines and returns its rows as stored."""
    checked_load_id(load_id)
    spark.sql(VERBATIM_TABLE_DDL.format(table=checked_table(table), location=location))
    view = f"logtide_load_{uuid.uuid4().hex}"
    verbatim_rows(lines).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = '{load_id}') SELECT {', '.join(VERBATIM_TABLE_COLUMNS)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table).where(F.col("load_id") == load_id).select(*VERBATIM_TABLE_COLUMNS)
