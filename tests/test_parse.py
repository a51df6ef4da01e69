"""Line parsing on hand-written edge cases, in two session time zones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logtide.operators import parse, reports
from logtide.sources.logtable import keyed_log_rows

# Invented log lines covering the dirty shapes a real access log holds.
EDGE_LINES = [
    ("normal", '192.0.2.1 - - [30/May/2013:23:59:58 +0800] "GET /a HTTP/1.1" 200 12', 10, True),
    ("exact duplicate", '192.0.2.1 - - [30/May/2013:23:59:58 +0800] "GET /a HTTP/1.1" 200 12', 10, True),
    ("next day, no size", '192.0.2.2 - - [31/May/2013:00:00:01 +0800] "GET /a?x=1 HTTP/1.1" 304 -', 10, True),
    ("trailing spaces", '10.0.0.1 - - [30/May/2013:10:00:00 +0800] "POST /b HTTP/1.1" 500 0  ', 10, True),
    ("unquoted method", "192.0.2.3 - - [30/May/2013:10:00:00 +0800] GET /a HTTP/1.1 200 1", 10, True),
    ("IPv6, other offset", "2001:db8::1 - u1 [30/May/2013:10:00:00 -0500] \"GET /it's HTTP/1.1\" 404 7", 10, True),
    ("empty request", '192.0.2.4 - - [30/May/2013:10:00:00 +0800] "-" 400 -', 8, False),
    ("space in resource", '192.0.2.5 - - [30/May/2013:10:00:00 +0800] "GET /a b HTTP/1.1" 200 1', 11, False),
    ("double space", '192.0.2.6  - - [30/May/2013:10:00:00 +0800] "GET /a HTTP/1.1" 200 1', 11, False),
    ("impossible hour", '192.0.2.7 - - [30/May/2013:25:00:00 +0800] "GET /a HTTP/1.1" 200 1', 10, False),
    ("empty line", "", 1, False),
    ("only spaces", "   ", 1, False),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [Row(source="/logs/dt=2013-05-30/a.log", byte_offset=i * 100, line=line)
            for i, (_, line, _, _) in enumerate(EDGE_LINES)]
    # The same block read twice: whole rows repeat and must count once.
    rows += rows[:3]
    return spark.createDataFrame(rows, "source string, byte_offset bigint, line string")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_edge_lines_parse_the_same_in_every_zone(spark, edge_lines, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        parsed = parse.parse_access_log(edge_lines).orderBy("byte_offset")
        rows = parsed.select(
            "n_fields", "well_formed", F.unix_seconds("ts").alias("epoch"),
            F.col("local_ts").cast("string").alias("wall"), "method", "status", "bytes", "ident", "auth_user",
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(rows) == len(EDGE_LINES)
    for (case, _, n_fields, well_formed), row in zip(EDGE_LINES, rows):
        assert row.n_fields == n_fields, case
        assert row.well_formed == well_formed, case
    assert rows[0].epoch == 1369929598
    assert rows[0].wall == "2013-05-30 23:59:58"
    assert rows[2].epoch == 1369929601 and rows[2].bytes is None
    assert rows[4].method == "GET"
    assert rows[5].auth_user == "u1" and rows[5].ident is None
    assert rows[5].epoch == 1369926000  # 10:00 at -0500 is 15:00 UTC
    assert rows[9].epoch is None and rows[9].wall is None


def test_row_keys_are_unique_repeatable_and_shaped(spark, edge_lines):
    keyed = keyed_log_rows(parse.parse_access_log(edge_lines))
    first = {r.byte_offset: r.row_key for r in keyed.collect()}
    again = {r.byte_offset: r.row_key for r in keyed_log_rows(parse.parse_access_log(edge_lines)).collect()}
    assert first == again
    assert len(set(first.values())) == len(first) == len(EDGE_LINES)
    assert re.match(r"^[0-9a-f]{32}_192\.0\.2\.1_1369929598$", first[0])
    assert re.match(r"^[0-9a-f]{32}_192\.0\.2\.1_1369929598$", first[100])
    assert first[0] != first[100]
    assert re.match(r"^[0-9a-f]{32}_192\.0\.2\.7_$", first[900])


def test_client_counts_keep_blank_lines_and_duplicates(spark, edge_lines):
    counts = {r.ip: r["count"] for r in reports.client_counts(parse.client_lines(edge_lines)).collect()}
    assert counts["192.0.2.1"] == 2
    assert counts[""] == 2
    assert sum(counts.values()) == len(EDGE_LINES)
    assert all(v == 1 for k, v in counts.items() if k not in ("192.0.2.1", ""))


def test_malformed_lines_and_reasons(spark, edge_lines):
    bad = {r.byte_offset: r.reason for r in parse.malformed_lines(edge_lines).collect()}
    assert bad == {600: "field_count", 700: "field_count", 800: "field_count", 900: "bad_time",
                   1000: "field_count", 1100: "field_count"}


def test_pinned_business_date(spark, edge_lines):
    reqs = parse.requests(edge_lines, ["local_ts", "utc_offset"])
    stamps = {r.byte_offset: r.time_stamp for r in reports.request_times_pinned_date(reqs).collect()}
    assert stamps[0] == 1369929598
    assert stamps[200] == 1369843201
