"""Panels and daily counts stay right when dates are refreshed in any order, also dates that lost their requests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logtide.operators import panels
from logtide.plans import batch
from logtide.sources import tables


def _rows(df):
    return sorted(map(str, df.collect()))


def _less_a_day(spark, tables_dir, scratch_dir, day):
    """The tables again, with all lines of one day gone, but for its malformed ones."""
    folder = os.path.join(scratch_dir, "less")
    lines = tables.access_lines(spark, tables_dir)
    text = F.date_format(F.lit(day), "dd/MMM/yyyy:")
    lines.where(~F.col("line").contains(text)).write.parquet(os.path.join(folder, "access_lines.parquet"))
    for name in ("ip_ranges", "isp_replies", "location_replies"):
        tables.read_table(spark, tables_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_panels_by_date_equal_one_refresh(spark, sf0001, scratch_dir):
    want = _rows(batch.dashboard_all_panels(spark, sf0001))
    days = sorted(r.log_date for r in batch.pv_uv_by_day(spark, sf0001).collect())
    reqs = batch.stored_requests(spark, sf0001, "ip", "local_ts", "method", "status", "resource")
    ranges, root = tables.ip_ranges(spark, sf0001), os.path.join(scratch_dir, "panels")
    for dates in (days[9:], days[:4], days[2:12], days[3:4]):
        panels.refresh_panels(reqs, ranges, root, dates)
    assert _rows(panels.read_panels(spark, root)) == want

    gone = days[5]
    less = _less_a_day(spark, sf0001, scratch_dir, gone)
    after = _rows(batch.dashboard_all_panels(spark, less, [gone], root))
    assert after == _rows(batch.dashboard_all_panels(spark, less)) != want
    assert _rows(batch.dashboard_all_panels(spark, less, None, root)) == after


def test_a_day_without_requests_loses_its_counts(spark, sf0001, scratch_dir):
    path, root = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "dashboard")
    before = batch.daily_client_counts_merge(spark, sf0001, table_path=path).collect()
    gone = sorted({r.log_date for r in before})[3]
    batch.dashboard_refresh_for_date(spark, sf0001, str(gone), root)
    less = _less_a_day(spark, sf0001, scratch_dir, gone)
    after = batch.daily_client_counts_merge(spark, less, dates=[str(gone)], table_path=path)
    assert _rows(after) == sorted(str(r) for r in before if r.log_date != gone)
    assert {r.rows for r in batch.dashboard_refresh_for_date(spark, less, str(gone), root).collect()} == {0}
