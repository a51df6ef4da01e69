"""Periods in which the site was failing: unbroken runs of time windows with many server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def server_error_incidents(reqs: DataFrame, minutes: int = 10, share: float = 0.1) -> DataFrame:
    """incident_start, incident_end, requests, server_errors, clients, top_resource.

    ``reqs`` holds well-formed requests with ip, ts, status and resource. Windows are
    counted from 1970-01-01 UTC. One is bad if server errors (status 500 to 599) occur and
    are at least ``share`` of its requests; any other window, also one without requests,
    ends a run. ``clients`` got an error; ``top_resource`` has the most errors, ties by
    bytes. Requests are counted by window, and errors also by client and resource, before
    runs are formed, so what is put in order is one row for each bad window.
    """
    seconds = minutes * 60
    is_error = F.col("status").between(500, 599)
    counted = reqs.groupBy(
        F.floor(F.unix_seconds("ts") / seconds).alias("window"), is_error.alias("is_error"),
        F.when(is_error, F.col("ip")).alias("ip"), F.when(is_error, F.col("resource")).alias("resource"),
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    errors = F.coalesce(F.sum(F.when(F.col("is_error"), F.col("n"))), F.lit(0))
    bad = counted.groupBy("window").agg(F.sum("n").alias("requests"), errors.alias("server_errors")).where(
        (F.col("server_errors") > 0) & (F.col("server_errors") / F.col("requests") >= share)
    )
    # In a run, the window grows as fast as its rank.
    runs = bad.withColumn("run", F.col("window") - F.row_number().over(Window.orderBy("window"))).checkpoint()
    times = runs.groupBy("run").agg(
        F.timestamp_seconds(F.min("window") * seconds).alias("incident_start"), F.timestamp_seconds((F.max("window") + 1) * seconds).alias("incident_end"),
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"),
    )
    failed = counted.where("is_error").join(runs.select("window", "run"), "window")
    clients = failed.groupBy("run").agg(F.count_distinct("ip").alias("clients"))
    by_resource = failed.groupBy("run", "resource").agg(F.sum("n").alias("n"))
    top = by_resource.groupBy("run").agg(F.min(F.struct(-F.col("n"), "resource")).alias("top")).select("run", F.col("top.resource").alias("top_resource"))
    return times.join(clients, "run").join(top, "run").drop("run").select(
        "incident_start", "incident_end", "requests", "server_errors", "clients", "top_resource"
    )
