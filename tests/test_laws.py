"""Conservation laws between jobs: nothing is dropped or counted twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logtide.plans import batch
from logtide.sources.logtext import read_log_lines


def _sum(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


@pytest.fixture(scope="module")
def totals(spark, data_root):
    row = batch.total_requests(spark, os.path.join(data_root, "odd")).collect()[0]
    return row.lines, row.requests


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_line_laws(spark, odd, totals):
    lines, requests = totals
    counts = batch.client_request_counts(spark, odd)
    assert _sum(counts, "count") == lines
    assert _sum(batch.pv_by_province(spark, odd), "pv") == lines
    assert _sum(batch.pv_by_isp(spark, odd), "pv") == lines
    geo = batch.client_geo_by_ranges(spark, odd)
    assert geo.count() == counts.count()
    unmatched = _sum(batch.unmatched_clients(spark, odd), "count") or 0
    assert unmatched + _sum(geo.where("range_id IS NOT NULL"), "count") == lines
    for job in (batch.isp_enrichment_load, batch.location_enrichment_load):
        enriched = job(spark, odd)
        assert enriched.count() == counts.count() and _sum(enriched, "count") == lines
    coverage = batch.client_reply_coverage(spark, odd)
    for service in ("isp", "location"):
        assert _sum(coverage.where(F.col("service") == service), "pv") == lines
    rollup = batch.pv_geo_rollup(spark, odd)
    for level in range(5):
        assert _sum(rollup.where(F.col("level") == level), "pv") == lines


def test_request_laws(spark, odd, totals):
    lines, requests = totals
    assert _sum(batch.method_counts_load(spark, odd), "count") == requests
    assert _sum(batch.status_counts_load(spark, odd), "count") == requests
    assert _sum(batch.pv_by_time_of_day(spark, odd), "pv") == requests
    assert _sum(batch.pv_uv_by_day(spark, odd), "pv") == requests
    assert _sum(batch.pv_by_province_by_day(spark, odd), "pv") == requests
    assert _sum(batch.hourly_pv_by_province(spark, odd), "pv") == requests
    assert _sum(batch.visit_sessions(spark, odd), "requests") == requests
    assert batch.request_time_export(spark, odd).count() == requests
    assert batch.malformed_lines(spark, odd).count() == lines - requests
    new = batch.new_clients_by_day(spark, odd)
    assert _sum(new, "new_clients") == batch.client_activity_span(spark, odd).count()
    quality = batch.log_quality_by_source(spark, odd)
    assert _sum(quality, "lines") == lines and _sum(quality, "well_formed") == requests
    shares = batch.status_class_by_hour(spark, odd).groupBy("hour_start").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())


def test_text_files_read_with_their_source(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    # Two small log files made up for the test; the second ends without a newline.
    with open(os.path.join(folder, "a.log"), "w") as fh:
        fh.write('192.0.2.1 - - [30/May/2013:23:59:58 +0800] "GET /a HTTP/1.1" 200 12\n\n   \n')
    with open(os.path.join(folder, "b.log"), "w") as fh:
        fh.write('192.0.2.2 - - [30/May/2013:23:59:59 +0800] "GET /b HTTP/1.1" 404 -')
    rows = read_log_lines(spark, folder).collect()
    got = sorted((os.path.basename(r.source), r.byte_offset, r.line) for r in rows)
    first = '192.0.2.1 - - [30/May/2013:23:59:58 +0800] "GET /a HTTP/1.1" 200 12'
    assert got == [
        ("a.log", 0, first), ("a.log", len(first) + 1, ""), ("a.log", len(first) + 2, "   "),
        ("b.log", 0, '192.0.2.2 - - [30/May/2013:23:59:59 +0800] "GET /b HTTP/1.1" 404 -'),
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_raw_files_round_trip_to_the_line_table(spark, scratch_dir, sf0001, split_bytes):
    from logtide.operators.parse import distinct_lines
    from logtide.sources import tables

    lines = distinct_lines(tables.access_lines(spark, sf0001)).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.source, []).append((r.byte_offset, r.line))
    root = os.path.join(scratch_dir, "raw")
    for source, rows in by_file.items():
        path = root + source
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            for offset, line in sorted(rows):
                assert fh.tell() == offset
                fh.write(line.encode("utf-8") + b"\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        back = read_log_lines(spark, root + "/landing/weblog/*/").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    prefix = "file:" + root
    got = sorted((r.source[len(prefix):] if r.source.startswith(prefix) else r.source, r.byte_offset, r.line)
                 for r in back)
    assert got == sorted((r.source, r.byte_offset, r.line) for r in lines)


def test_pinned_time_export_matches_pinned_report(spark, sf0001):
    pinned = batch.request_time_export(spark, sf0001, load_id="pinned", table="log_pinned",
                                       business_date="2013-05-30")
    report = batch.request_times_pinned_date(spark, sf0001)
    assert sorted(r.time_stamp for r in pinned.collect()) == sorted(r.time_stamp for r in report.collect())
