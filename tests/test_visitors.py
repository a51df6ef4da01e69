"""Jobs on visitors against SQL, and against brute force with one client that sends a third of all lines."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from logtide.operators import combined, crawlers, flow, incidents, pseudonyms
from logtide.plans import batch, visitor_sql, visitors

CASES = [
    (visitors.crawler_clients, visitor_sql.CRAWLER_CLIENTS),
    (visitors.server_error_incidents, visitor_sql.SERVER_ERROR_INCIDENTS),
    (visitors.visit_page_flow, visitor_sql.VISIT_PAGE_FLOW),
    (visitors.top_referrers, visitor_sql.TOP_REFERRERS),
    (visitors.broken_links, visitor_sql.BROKEN_LINKS),
    (visitors.slow_growth_resources, visitor_sql.SLOW_GROWTH_RESOURCES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_equal_sql(spark, odd_dir, sf001, job, sql):
    for folder in (odd_dir, sf001):
        assert_same_rows(job(spark, folder), folder, sql)


def _requests(n: int) -> list[tuple]:
    """Made-up requests: bursts, ties, pauses of exactly a span or gap, and a hot client."""
    deal, at, rows = random.Random(6), 1_700_000_000, []
    for i in range(n):
        at += deal.choice([0, 0, 1, 7, 60, 600, 1800, 1801]) if deal.random() < 0.4 else 0
        ip = "hot" if i % 3 == 0 else f"c{deal.randrange(12)}"
        path = deal.choice(["/", "/a", "/b?x", "/b", "/robots.txt?1", "/Robots.txt"] if ip in ("c1", "hot") else ["/", "/a", "/b"])
        rows.append((ip, at, path, deal.choice([200, 200, 200, 404, 500, 599, 600]), "f", i))
    return rows


def _frame(spark, rows, shift: int = 0):
    df = spark.createDataFrame(rows, "ip string, s long, resource string, status int, source string, byte_offset long")
    return df.withColumn("ts", F.timestamp_seconds(F.col("s") + shift)).repartition(4)


def test_crawlers_do_not_depend_on_the_clock(spark):
    rows, want = _requests(900), set()
    for ip in {r[0] for r in rows}:
        times = [r[1] for r in rows if r[0] == ip]
        peak = max(sum(t <= u < t + 3600 for u in times) for t in times)
        robots = sum(r[0] == ip and r[2].split("?")[0] == "/robots.txt" for r in rows)
        if peak >= 30 or robots:
            want.add((ip, len(times), robots, peak, len(times) / len(rows)))
    for shift in (0, 1234, 3599):
        got = crawlers.crawler_clients(_frame(spark, rows, shift), limit=30)
        assert {tuple(r) for r in got.collect()} == want


def test_steps_do_not_depend_on_chunks(spark):
    rows = _requests(900)
    steps = Counter()
    for ip in {r[0] for r in rows}:
        own = sorted((r[1], r[4], r[5], r[2].split("?")[0]) for r in rows if r[0] == ip)
        for this, after in zip(own, [*own[1:], None], strict=True):
            steps[this[3], after[3] if after and after[0] - this[0] <= 1800 else None] += 1
    for chunk in (1, 60, 100_000):
        got = flow.page_flow(_frame(spark, rows), chunk_seconds=chunk).collect()
        assert {(r.from_path, r.to_path): r.steps for r in got} == steps
    assert abs(sum(r.share for r in got) - len({r.from_path for r in got})) < 1e-9


def test_a_window_without_requests_ends_an_incident(spark):
    def at(minute):
        return 600 * 2_000_000 + 60 * minute

    rows = [("a", at(0), "/x", 500, "f", 0), ("b", at(11), "/y", 503, "f", 1), ("b", at(12), "/x", 200, "f", 2), ("a", at(35), "/z", 502, "f", 3), ("a", at(45), "/z", 499, "f", 4)]
    got = incidents.server_error_incidents(_frame(spark, rows)).orderBy("incident_start").collect()
    begin = dt.datetime.fromtimestamp(at(0))
    assert [(r.incident_start - begin, r.incident_end - begin) for r in got] == [(dt.timedelta(minutes=a), dt.timedelta(minutes=b)) for a, b in ((0, 20), (30, 40))]
    assert [tuple(r)[2:] for r in got] == [(3, 2, 2, "/x"), (1, 1, 1, "/z")]


def test_a_window_at_the_limit_is_bad(spark):
    # 7 of 70 are a tenth, though 0.1 * 70 is more than 7 in floating point.
    rows = [("a", 600 * 2_000_000 + i, "/x", 500 if i < 7 else 200, "f", i) for i in range(70)]
    assert [r.server_errors for r in incidents.server_error_incidents(_frame(spark, rows)).collect()] == [7]


@pytest.mark.parametrize("job", [crawlers.crawler_clients, flow.page_flow, incidents.server_error_incidents])
def test_no_requests_give_no_rows(spark, job):
    assert job(_frame(spark, [])).collect() == []


def test_lines_with_more_or_less_name_no_referrer(spark):
    # Lines made up for the test.
    head = '192.0.2.1 - - [30/May/2013:23:59:58 +0800] "GET /a HTTP/1.1" 404 -'
    lines = [
        f'{head} "/p \\" q" "agent" \r\n', f'{head} "" "agent"', f'{head} "-" "agent"', head, f'{head} "/p"', f'{head} "/p" "agent" more',
        f'{head} "/p" "agent', f'{head}  "/p" "agent"', f'x {head} "/p" "agent"', f'{head} "/p\\" "agent"', head.replace("404", "4x4") + ' "/p" "agent"',
    ]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)] * 2, "source string, byte_offset long, line string")
    assert [(r.referrer, r.resource, r.hits) for r in combined.broken_links(rows).collect()] == [('/p \\" q', "/a", 1)]


def test_pseudonyms_are_keyed_hashes(spark):
    rows = spark.createDataFrame([("192.0.2.1", "ann"), ("192.0.2.1", None), ("ann", "ann"), ("", "ä")], "ip string, auth_user string")
    for secret in ("made up", "x" * 64, "long " * 30):
        def hidden(column, text):
            return text if text is None else hmac.new(secret.encode(), f"{column}\0{text}".encode(), hashlib.sha256).hexdigest()

        named = pseudonyms.pseudonyms(rows, secret, {"client": "ip", "user": "auth_user"})
        assert [tuple(r) for r in named.collect()] == [(hidden("client", r.ip), hidden("user", r.auth_user)) for r in rows.collect()]
        plan = named._jdf.queryExecution().toString()
        assert secret not in plan and bytes(b ^ 0x36 for b in secret.encode()[:4]).hex() not in plan.lower()


def test_the_shared_copy_names_nobody(spark, odd_dir, scratch_dir):
    path = os.path.join(scratch_dir, "copy")
    rows = visitors.pseudonymized_log_export(spark, odd_dir, "made up", path).collect()
    assert len(rows) == batch.total_requests(spark, odd_dir).first().requests
    assert sorted(map(str, visitors.pseudonymized_log_export(spark, odd_dir, "made up").collect())) == sorted(map(str, rows))
    clients = {r.ip for r in batch.client_request_counts(spark, odd_dir).collect()} - {""}
    for row in rows:
        assert "?" not in row.path and row.client not in clients and len(row.client) == 64
