"""Which page visitors open next, and where they leave.

A request is followed by the client's next request if the pause is no longer than the
gap of a visit. As with visits, each client's time line is cut into chunks. Steps inside a
chunk are counted there; only the first and last request of each chunk keep their client
and time, and the last one finds its successor in the client's next chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.reports import path_of
from logtide.operators.sessions import DEFAULT_CHUNK_SECONDS


def page_flow(reqs: DataFrame, gap_minutes: float = 30, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """from_path, to_path, steps, share; ``to_path`` is NULL where a visit ends.

    ``reqs`` holds well-formed requests with ip, ts, resource, source and byte_offset, by
    which requests of the same instant are ordered. ``share`` is of all steps from ``from_path``.
    """
    gap = round(gap_minutes * 60_000_000)
    base = reqs.select(
        "ip", F.floor(F.unix_seconds("ts") / chunk_seconds).alias("chunk"), F.unix_micros("ts").alias("us"),
        "source", "byte_offset", path_of(F.col("resource")).alias("path"),
    )
    in_chunk = Window.partitionBy("ip", "chunk").orderBy("us", "source", "byte_offset")
    row = F.struct("us", "path")
    marked = base.select("*", F.lead(row).over(in_chunk).alias("next"), F.lag("us").over(in_chunk).isNull().alias("is_first"))
    is_last = F.col("next").isNull()
    at_edge = is_last | F.col("is_first")
    follows = F.col("next.us") - F.col("us") <= gap
    pieces = marked.groupBy(
        F.when(at_edge, F.col("ip")).alias("ip"), F.when(at_edge, F.col("chunk")).alias("chunk"), F.when(at_edge, F.col("us")).alias("us"),
        "path", F.when(follows, F.col("next.path")).alias("to_path"), "is_first", is_last.alias("is_last"),
    ).agg(F.count(F.lit(1)).alias("steps")).checkpoint()

    by_chunk = Window.partitionBy("ip").orderBy("chunk")
    firsts = pieces.where("is_first").select("ip", "chunk", F.lead(row).over(by_chunk).alias("next"))
    lasts = pieces.where("is_last").drop("to_path").join(firsts, ["ip", "chunk"])
    steps = pieces.where("NOT is_last").select("path", "to_path", "steps").union(
        lasts.select("path", F.when(follows, F.col("next.path")), "steps")
    )
    counted = steps.groupBy(F.col("path").alias("from_path"), "to_path").agg(F.sum("steps").alias("steps"))
    return counted.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_path")))
