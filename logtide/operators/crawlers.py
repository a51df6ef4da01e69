"""Clients that behave like crawlers: many requests within a span, or a look at robots.txt.

The span slides with the requests and is not tied to the clock. To find a client's
busiest span without gathering all its requests in one task, its time line is cut into
chunks as long as the span. A span that starts in a chunk ends in that chunk or the next,
so a chunk and a copy of the one behind it are enough. Requests of one instant are
counted first, which bounds a chunk by the instants in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.reports import path_of


def peak_requests(instants: DataFrame, span_us: int) -> DataFrame:
    """``ip`` and ``peak``: the most ``requests`` of a client within any span.

    ``instants`` has one row for each ``ip`` and ``us`` (microseconds).
    """
    chunk = F.floor(F.col("us") / span_us)
    placed = instants.select("ip", "us", "requests", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    placed = placed.withColumn("chunk", chunk - F.col("back"))
    ahead = Window.partitionBy("ip", "chunk").orderBy("us").rangeBetween(0, span_us - 1)
    return placed.withColumn("within", F.sum("requests").over(ahead)).groupBy("ip").agg(F.max("within").alias("peak"))


def crawler_clients(reqs: DataFrame, span_minutes: float = 60, limit: int = 60) -> DataFrame:
    """ip, requests, robots_fetches, peak, pv_share of clients with ``limit`` requests within a span or a fetch of /robots.txt.

    ``reqs`` holds well-formed requests with ip, ts and resource. A span is open at its end.
    """
    robots = path_of(F.col("resource")) == "/robots.txt"
    instants = reqs.groupBy("ip", F.unix_micros("ts").alias("us")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(robots).alias("robots_fetches")
    ).checkpoint()
    clients = instants.groupBy("ip").agg(*(F.sum(c).alias(c) for c in ("requests", "robots_fetches")))
    total = instants.agg(F.sum("requests")).first()[0]
    peaks = peak_requests(instants, round(span_minutes * 60_000_000))
    found = clients.join(peaks, "ip").where((F.col("peak") >= limit) | (F.col("robots_fetches") >= 1))
    return found.select("ip", "requests", "robots_fetches", "peak", (F.col("requests") / F.lit(total)).alias("pv_share"))
