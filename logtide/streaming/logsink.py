"""Streams into the log table, where files are loaded too.

Each micro-batch is a load of its own, named after the stream, its checkpoint and the
batch. A batch that runs again after a stop therefore replaces what it wrote before,
and the table holds every message once. Small loads are merged later.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions import logline
from logtide.operators.parse import LINE_KEY
from logtide.sources.logtable import STORED_COLUMNS, keyed_log_rows, load_ids, store_load
from logtide.streaming.messages import lines_of

_BATCH = re.compile(r"(?P<stream>.+)-(?P<kind>batch|upto)-(?P<number>[0-9]{10})")
_FIRST_PARTS = "(?s)^(.*)/[^/]*$"


def message_rows(messages: DataFrame) -> DataFrame:
    """Messages as keyed rows of the log table; tombstones (null values) give none."""
    place = F.concat_ws("/", "topic", "kafka_partition").alias("source")
    lines = lines_of(messages).select(place, F.col("msg_offset").alias("byte_offset"), "msg_ts", *logline.parsed_fields(F.col("value")))
    return keyed_log_rows(lines)


def message_key(stored: DataFrame) -> DataFrame:
    """Stored rows of messages with ``topic``, ``kafka_partition`` and ``msg_offset``."""
    return stored.where(F.col("msg_ts").isNotNull()).withColumns({
        "topic": F.regexp_extract("source", _FIRST_PARTS, 1),
        "kafka_partition": F.substring_index("source", "/", -1).cast("int"), "msg_offset": F.col("byte_offset"),
    })


def unseen_rows(rows: DataFrame, table: str, load_id: str) -> DataFrame:
    """Each row once, without those that another load of the log table has.

    Copies of a line have the same day, so only the table's days that occur in ``rows``
    are read, and of them only the key.
    """
    days = [r.log_date for r in rows.select("log_date").distinct().collect()]
    of_days = F.col("log_date").isin([d for d in days if d is not None])
    known = rows.sparkSession.table(table).where(F.col("load_id") != load_id)
    known = known.where(of_days | F.col("log_date").isNull() if None in days else of_days)
    return rows.distinct().join(known.select(*LINE_KEY), LINE_KEY, "left_anti")


def start_log_table_sink(
    rows: DataFrame, table: str, checkpoint: str, name: str, read_twice: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Writes a stream of keyed rows to the registered log table, each once across restarts.

    ``read_twice`` says that the source may deliver a row again in a later batch, as log
    shippers do. Rows known from another load are then left out, at the price of
    reading the keys of the batch's days.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # The id is kept in the checkpoint, so it outlives a stop.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{name}-{query}-batch-{number:010d}"
        kept = unseen_rows(batch, table, load_id) if read_twice else batch
        store_load(spark, kept.select(STORED_COLUMNS), table, load_id, only_written_days=True)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def merge_batches(spark: SparkSession, table: str) -> list[str]:
    """Merges the loads of finished batches into one load for each stream, and returns those loads.

    The newest batch of a stream stays, since it may run again. The merged load is named
    after the last batch in it; batches up to that one are then emptied. A merge that was
    stopped in between is finished by the next. Until then, and during a merge, a
    report over the table can count rows twice, so merge when none runs.
    """
    batches, merged = defaultdict(dict), defaultdict(int)
    for load_id in load_ids(spark, table):
        if found := _BATCH.fullmatch(load_id):
            stream, number = found["stream"], int(found["number"])
            if found["kind"] == "batch":
                batches[stream][number] = load_id
            else:
                merged[stream] = max(merged[stream], number + 1)
    new = []
    for stream, loads in batches.items():
        done = [load for number, load in loads.items() if number < merged[stream]]
        finished = sorted(number for number in loads if number >= merged[stream])[:-1]
        if len(finished) > 1:
            new.append(f"{stream}-upto-{finished[-1]:010d}")
            rows = spark.table(table).where(F.col("load_id").isin([loads[n] for n in finished]))
            store_load(spark, rows.select(STORED_COLUMNS).hint("rebalance", "log_date"), table, new[-1], only_written_days=True)
            done += [loads[n] for n in finished]
        nothing = spark.createDataFrame([], spark.table(table).schema)
        for load in done:
            store_load(spark, nothing, table, load)
    return new
