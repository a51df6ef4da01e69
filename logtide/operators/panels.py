"""Dashboard panels by date, kept right when dates are loaded again.

All panels share one shape: ``period``, ``panel``, ``item``, ``detail`` and ``pv``. Requests are
counted for all of them in one pass, and clients are located after that. Each panel has a
folder with a partition for each date. A refreshed date also gets a row with ``pv`` 0 in
every panel, which readers skip: it replaces the partition of a date that has lost its
requests, in the same write as all others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import logline
from logtide.operators.geo import geo_by_ranges
from logtide.operators.ranking import top_n_per_group
from logtide.session import path_exists, run_folder

PANEL_SCHEMA = "item STRING, detail STRING, pv BIGINT, panel STRING, period STRING"
#: Busy seconds are kept for each date, since the busiest of a month are among them.
DAILY_PANELS = ("province", "isp", "hour", "method", "status", "abnormal", "resource", "second")
#: Rows of a panel that shows only the first ones.
TOP = 20


def _entry(panel: str, item: Column, detail: Column | None = None) -> Column:
    return F.struct(F.lit(panel).alias("panel"), item.alias("item"), (F.lit(None).cast("string") if detail is None else detail).alias("detail"))


def daily_panels(reqs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``DAILY_PANELS`` for well-formed requests with log_date, ip, local_ts, method, status and resource."""
    status = F.col("status").cast("string")
    entries = F.array(
        _entry("client", F.col("ip")), _entry("hour", logline.wall_clock_text(F.col("local_ts"), 13).substr(12, 2)),
        _entry("method", F.col("method")), _entry("status", status), _entry("resource", F.col("resource")),
        _entry("second", logline.wall_clock_text(F.col("local_ts"), 19)),
        F.when(F.col("status") != 200, _entry("abnormal", F.col("resource"), status)),
    )
    told = reqs.select(F.col("log_date").cast("string").alias("period"), F.explode(entries).alias("e")).where("e IS NOT NULL")
    counted = told.groupBy("period", "e.panel", "e.item", "e.detail").agg(F.count(F.lit(1)).alias("pv"))
    # Parquet holds the repeated texts once, and the counts are merged once; a checkpoint does neither.
    folder = run_folder(reqs.sparkSession, "panel-counts")
    counted.write.parquet(folder)
    counted = reqs.sparkSession.read.parquet(folder)

    clients = counted.where("panel = 'client'").select("period", F.col("item").alias("ip"), F.col("pv").alias("count"))
    located = geo_by_ranges(clients, ranges, keep=["period"]).select(
        "period", "count", F.explode(F.array(_entry("province", F.col("province")), _entry("isp", F.col("province"), F.col("isp")))).alias("e")
    )
    located = located.groupBy("period", "e.panel", "e.item", "e.detail").agg(F.sum("count").alias("pv"))
    cut = top_n_per_group(counted.where("panel IN ('resource', 'second')"), ["period", "panel"], [F.desc("pv"), F.asc("item")], TOP)
    whole = counted.where("panel NOT IN ('client', 'resource', 'second')")
    return whole.unionByName(cut.drop("rank")).unionByName(located)


def _write(rows: DataFrame, panels: Iterable[str], periods: Iterable[str], path: str) -> None:
    marks = [(None, None, 0, panel, period) for panel in panels for period in periods]
    every = rows.unionByName(rows.sparkSession.createDataFrame(marks, PANEL_SCHEMA))
    every.hint("rebalance", "panel", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("panel", "period").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).where("pv > 0").select("period", "panel", "item", "detail", "pv")


def refresh_panels(reqs: DataFrame, ranges: DataFrame, root: str, dates: Iterable[dt.date] | None = None) -> None:
    """Replaces the panels of the given dates, and the busiest seconds of their months.

    ``reqs`` must hold all requests of these dates; those of others are not looked at.
    Without ``dates``, all dates in ``reqs`` and in the panels are refreshed. Refreshes of
    different months can run side by side.
    """
    spark, daily, monthly = reqs.sparkSession, f"{root}/daily", f"{root}/monthly"
    if dates is None:
        periods = {str(r.log_date) for r in reqs.select("log_date").distinct().collect()}
        if path_exists(spark, daily):
            periods |= {r.period for r in spark.read.schema(PANEL_SCHEMA).parquet(daily).select("period").distinct().collect()}
    else:
        dates = list(dates)
        periods, reqs = {str(d) for d in dates}, reqs.where(F.col("log_date").isin(dates))
    _write(daily_panels(reqs, ranges), DAILY_PANELS, sorted(periods), daily)

    months = sorted({p[:7] for p in periods})
    seconds = _read(spark, daily).where((F.col("panel") == "second") & F.col("period").substr(1, 7).isin(months))
    seconds = seconds.withColumns({"panel": F.lit("peak"), "period": F.col("period").substr(1, 7)})
    peaks = top_n_per_group(seconds, ["period"], [F.desc("pv"), F.asc("item")], TOP).drop("rank")
    _write(peaks, ["peak"], months, monthly)


def read_panels(spark: SparkSession, root: str) -> DataFrame:
    """period, panel, item, detail, pv of all panels."""
    return _read(spark, f"{root}/daily").where("panel != 'second'").unionByName(_read(spark, f"{root}/monthly"))
