"""Visits: runs of one client's requests with no pause longer than a gap.

A plain ``lag`` over each client's requests would place all requests of a
client in one task, and one client may send a third of all lines. Instead
the time line of every client is cut into fixed chunks:

1. inside each (client, chunk) the requests are ordered and a visit starts
   wherever the pause since the previous request exceeds the gap;
2. a per-chunk summary (first and last request, last visit start) decides,
   from the previous non-empty chunk of the client, whether a chunk's first
   request starts a visit and which visit is still open when it begins;
   that summary has one row per (client, chunk), not per request;
3. each segment of requests takes the latest visit start at or before it,
   and visits are aggregated by (client, visit start) with partial
   aggregation.

The result does not depend on the chunk length; the chunk only bounds how
many rows one window task sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One minute: even a client sending a third of all requests puts only one
# minute of its traffic into one window task, and its per-chunk summary has at
# most one row per minute of the logged period.
DEFAULT_CHUNK_SECONDS = 60


def visit_sessions(
    reqs: DataFrame, gap_minutes: float = 30, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """ip, session_start, session_end, requests, resources per visit.

    ``reqs`` holds well-formed requests with ip, ts and resource. Requests
    are reduced to segments (the runs inside one chunk between visit starts,
    per resource) right after the per-chunk window and checkpointed; the
    chunk summary is an aggregate of those segments, so the requests are read
    once and only segments take part in the join.
    """
    gap = int(float(gap_minutes) * 60 * 1_000_000)
    base = reqs.select(
        "ip", "ts", "resource",
        F.unix_micros("ts").alias("_us"),
        F.floor(F.unix_seconds("ts") / chunk_seconds).alias("_chunk"),
    )

    in_chunk = Window.partitionBy("ip", "_chunk").orderBy("_us")
    prev = F.lag("_us").over(in_chunk)
    marked = base.withColumn(
        "_start", F.when(prev.isNotNull() & (F.col("_us") - prev > gap), F.col("_us"))
    )
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_open", F.max("_start").over(running))

    segments = marked.groupBy("ip", "_chunk", "_open", "resource").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.min("ts").alias("_ts_min"),
        F.max("ts").alias("_ts_max"),
        F.count(F.lit(1)).alias("_requests"),
    )
    # Both sides of the join below start from the segments; a reliable
    # checkpoint keeps the log from being read and deduplicated twice.
    segments = segments.checkpoint(eager=True)
    chunks = segments.groupBy("ip", "_chunk").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.max("_open").alias("_last_start"),
    )
    by_chunk = Window.partitionBy("ip").orderBy("_chunk")
    prev_last = F.lag("_last").over(by_chunk)
    chunks = chunks.withColumn(
        "_head", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), F.col("_first"))
    )
    latest_start = F.coalesce("_last_start", "_head")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.max(latest_start).over(before)).select(
        "ip", "_chunk", "_head", "_carry"
    )

    assigned = segments.join(chunks, ["ip", "_chunk"]).withColumn(
        "_session", F.coalesce("_open", "_head", "_carry")
    )
    return assigned.groupBy("ip", "_session").agg(
        F.min("_ts_min").alias("session_start"),
        F.max("_ts_max").alias("session_end"),
        F.sum("_requests").cast("bigint").alias("requests"),
        F.count_distinct("resource").alias("resources"),
    ).select("ip", "session_start", "session_end", "requests", "resources")
