"""Range lookups: boundaries, both join strategies, validation and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.operators import geo

RANGE_COLS = "range_id bigint, ip_start bigint, ip_end bigint, country string, area string, " \
             "province string, city string, county string, isp string, lon double, lat double"


def _one_range(spark):
    # 192.0.2.0 - 192.1.0.255 spans two /16 blocks.
    start = 192 * 16777216 + 0 * 65536 + 2 * 256
    end = 192 * 16777216 + 1 * 65536 + 0 * 256 + 255
    return spark.createDataFrame(
        [(7, start, end, "C", "A", "P", "T", None, None, 1.5, 2.5)], RANGE_COLS
    )


INSIDE = ["192.0.2.0", "192.0.255.255", "192.1.0.0", "192.1.0.255"]
OUTSIDE = ["192.0.1.255", "192.1.1.0", "192.0.2.256", "2001:db8::1", "", None, " 192.0.2.5", "192.0.2"]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_boundaries_match_once_and_unmatched_rows_stay(spark, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    clients = spark.createDataFrame([(ip, 1) for ip in INSIDE + OUTSIDE], "ip string, count bigint")
    located = geo.geo_by_ranges(clients, _one_range(spark)).collect()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(located) == len(INSIDE) + len(OUTSIDE)
    by_ip = {r.ip: r for r in located}
    for ip in INSIDE:
        assert by_ip[ip].range_id == 7 and by_ip[ip].province == "P" and by_ip[ip].county is None
    for ip in OUTSIDE:
        assert by_ip[ip].range_id is None and by_ip[ip].province == "XX" and by_ip[ip].isp == "XX"


def test_strategies_agree_on_the_test_tables(spark, sf001):
    from logtide.plans import batch
    from logtide.sources import tables

    counts = batch.client_request_counts(spark, sf001)
    ranges = tables.ip_ranges(spark, sf001)
    located = geo.geo_by_ranges(counts, ranges)
    rows = sorted(map(tuple, located.collect()), key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = sorted(map(tuple, geo.geo_by_ranges(counts, ranges).collect()), key=repr)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == shuffled
    assert len(rows) == counts.count()


def test_lookup_is_a_hash_join_without_python(spark, sf001):
    from logtide.plans import batch

    plan = batch.client_geo_by_ranges(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_validation_finds_every_kind_of_problem(spark):
    rows = [
        (1, 0, 10), (2, 5, 20),          # overlap 1-2
        (3, 30, 25),                     # inverted
        (4, -1, 3),                      # out of space, overlaps 1
        (5, 100, 4294967296),            # out of space
        (6, 200, 300), (6, 400, 500),    # duplicate id; 5 covers both
        (7, 10, 10),                     # touches 1 and 2 at address 10
    ]
    ranges = spark.createDataFrame(rows, "range_id bigint, ip_start bigint, ip_end bigint")
    got = {tuple(r) for r in geo.validate_ip_ranges(ranges).collect()}
    assert (3, "inverted", None) in got
    assert (4, "out_of_space", None) in got and (5, "out_of_space", None) in got
    assert (6, "duplicate_id", None) in got
    for pair in [(1, 2), (1, 4), (5, 6), (1, 7), (2, 7)]:
        assert (pair[0], "overlap", pair[1]) in got
    assert (2, "overlap", 4) not in got
    with pytest.raises(geo.InvalidRangesError):
        clients = spark.createDataFrame([("0.0.0.1", 1)], "ip string, count bigint")
        geo.attach_ranges(clients, ranges.select(
            "range_id", "ip_start", "ip_end", *[F.lit("x").alias(c) for c in geo.GEO_TEXT]
        ), attributes=geo.GEO_TEXT)


def test_valid_dimension_has_no_problems(spark, sf001):
    from logtide.plans import batch

    assert batch.validate_ip_ranges(spark, sf001).count() == 0


def test_request_level_lookup_agrees_across_strategies(spark, sf001):
    from logtide.plans import batch
    from logtide.sources import tables

    reqs = batch._requests(spark, sf001, "ip", "log_date")
    ranges = tables.ip_ranges(spark, sf001)

    def per_province():
        located = geo.province_of_requests(reqs, ranges)
        return sorted(map(tuple, located.groupBy("log_date", "province").count().collect()), key=repr)

    joined = per_province()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = per_province()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined == shuffled
