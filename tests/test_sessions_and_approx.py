"""Visits against a brute-force split, and approximate panels within their bounds."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.operators import approx, sessions
from logtide.plans import batch

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def brute_force_visits(rows, gap_seconds):
    out = []
    by_ip = {}
    for ip, sec, res in rows:
        by_ip.setdefault(ip, []).append((sec, res))
    for ip, reqs in by_ip.items():
        reqs.sort()
        current = [reqs[0]]
        for sec, res in reqs[1:]:
            if sec - current[-1][0] > gap_seconds:
                out.append((ip, current[0][0], current[-1][0], len(current), len({r for _, r in current})))
                current = []
            current.append((sec, res))
        out.append((ip, current[0][0], current[-1][0], len(current), len({r for _, r in current})))
    return sorted(out)


def _visits(spark, rows, chunk_seconds):
    df = spark.createDataFrame(rows, "ip string, sec long, resource string").select(
        "ip", F.timestamp_seconds("sec").alias("ts"), "resource"
    )
    got = sessions.visit_sessions(df, 30, chunk_seconds).select(
        "ip", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "requests", "resources"
    )
    return sorted(map(tuple, got.collect()))


request = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=1_700_000_000, max_value=1_700_000_000 + 6 * 3600),
    st.sampled_from(["/x", "/y", "/z"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(request, min_size=1, max_size=60), st.sampled_from([60, 600, 7200]))
def test_visits_match_brute_force_for_any_chunk(spark, rows, chunk_seconds):
    assert _visits(spark, rows, chunk_seconds) == brute_force_visits(rows, 1800)


def test_visit_edges(spark):
    t = 1_700_000_000
    rows = [("a", t, "/x"), ("a", t, "/y"), ("a", t + 1800, "/x"), ("a", t + 3601, "/x"),
            ("b", t + 5, "/x")]
    assert _visits(spark, rows, 600) == brute_force_visits(rows, 1800)
    assert len(_visits(spark, rows, 600)) == 3


def test_visits_cover_every_request(spark, sf001):
    visits = batch.visit_sessions(spark, sf001)
    total = visits.agg(F.sum("requests")).collect()[0][0]
    assert total == batch.total_requests(spark, sf001).collect()[0].requests


def test_approximate_panels_within_bounds(spark, sf001):
    exact = {r.log_date: r.uv for r in batch.pv_uv_by_day(spark, sf001).collect()}
    for r in batch.approx_uv_by_day(spark, sf001).collect():
        want = exact[r.log_date]
        assert abs(r.uv_estimate - want) <= (0.05 * want if want >= 1000 else 10)

    reqs = batch._requests(spark, sf001, "resource", "bytes").where(F.col("bytes").isNotNull())
    values = {}
    for r in reqs.collect():
        values.setdefault(r.resource, []).append(r.bytes)
    for r in batch.approx_bytes_percentiles_by_resource(spark, sf001).collect():
        vals = sorted(values[r.resource])
        assert r.sized == len(vals)
        for got, q in ((r.p50, 0.5), (r.p95, 0.95)):
            ranks = [(i + 1) / len(vals) for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - q) for x in ranks) <= 0.01 + 1.0 / len(vals)

    top = {r.resource: r.count_estimate for r in batch.approx_top_resources(spark, sf001).collect()}
    counts = batch._requests(spark, sf001, "resource").groupBy("resource").count()
    n = sum(r["count"] for r in counts.collect())
    for r in counts.collect():
        if r["count"] >= 0.01 * n:
            assert abs(top[r.resource] - r["count"]) <= 0.001 * n
        if r["count"] < 0.005 * n:
            assert r.resource not in top


def test_province_estimates_within_bounds(spark, sf001):
    exact = {r.province: r for r in batch.pv_by_province_by_day(spark, sf001).groupBy("province")
             .agg(F.sum("pv").alias("pv")).collect()}
    located = batch._requests_by_province(spark, sf001)
    distinct = {r.province: r.n for r in located.groupBy("province")
                .agg(F.count_distinct("ip").alias("n")).collect()}
    for r in approx.approx_clients_by_province(located).collect():
        assert r.pv == exact[r.province].pv
        want = distinct[r.province]
        assert abs(r.clients_estimate - want) <= (0.05 * want if want >= 1000 else 10)
