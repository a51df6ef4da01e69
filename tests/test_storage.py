"""Sinks and sources: count files, shards, the log table, relational tables, merges."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from logtide.plans import batch
from logtide.sources import countfile


def test_count_file_round_trip_keeps_bytes_and_order(spark, scratch_dir, odd_dir):
    path = os.path.join(scratch_dir, "counts")
    counts = batch.client_request_counts(spark, odd_dir, path)
    back = countfile.read_counts(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    ips = [line.rsplit(b"\t", 1)[0] for line in text.split(b"\n") if line]
    assert ips == sorted(ips)


def test_count_file_with_a_bad_line_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    # A count file made up for the test, its second line broken on purpose.
    with open(os.path.join(path, "part-00000"), "w") as fh:
        fh.write("192.0.2.1\t3\nno separator here\n")
    try:
        countfile.read_counts(spark, path).collect()
    except Exception as exc:
        assert "does not fit" in str(exc)
    else:
        raise AssertionError("a bad line must fail the read")


def test_sorted_counts_file_and_ranks(spark, scratch_dir, odd_dir):
    out = os.path.join(scratch_dir, "sorted")
    ranked = batch.sorted_client_counts(spark, odd_dir, sep=" ", sorted_path=out).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    pairs = [line.rsplit(b" ", 1) for line in text.split(b"\n") if line]
    keys = [(-int(c), ip) for ip, c in pairs]
    assert keys == sorted(keys) and len(pairs) == len(ranked)


def test_shards_keep_every_line_once_and_balance(spark, scratch_dir, sf001):
    from logtide.operators.parse import distinct_lines
    from logtide.sources import tables

    out = os.path.join(scratch_dir, "shards")
    shards = batch.shard_log_lines(spark, sf001, n=5, path=out)
    lines = distinct_lines(tables.access_lines(spark, sf001)).select("line")
    assert sorted(r.line for r in shards.collect()) == sorted(r.line for r in lines.collect())
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    total = sum(sizes)
    assert len(sizes) == 5 and all(0.9 * total / 5 <= s <= 1.1 * total / 5 for s in sizes)


def test_bulk_load_rerun_replaces_only_its_load(spark, scratch_dir, sf0001):
    location = os.path.join(scratch_dir, "log")
    first = batch.bulk_load_log_table(spark, sf0001, "a", table="log_rerun", location=location)
    n = first.count()
    batch.bulk_load_log_table(spark, sf0001, "b", table="log_rerun", location=location)
    batch.bulk_load_log_table(spark, sf0001, "a", table="log_rerun", location=location)
    table = spark.table("log_rerun")
    counts = {r.load_id: r["count"] for r in table.groupBy("load_id").count().collect()}
    assert counts == {"a": n, "b": n}
    keys = table.where("load_id = 'a'").select("row_key")
    assert keys.distinct().count() == n


def test_reply_cache_merge_twice_changes_nothing(spark, scratch_dir, sf0001):
    path = os.path.join(scratch_dir, "cache")
    once = sorted(map(tuple, batch.isp_reply_cache_upsert(spark, sf0001, path).collect()))
    twice = sorted(map(tuple, batch.isp_reply_cache_upsert(spark, sf0001, path).collect()))
    assert once == twice
    assert sorted(os.listdir(path)) == ["version=0", "version=1"]


def test_daily_merge_replaces_reloaded_days(spark, scratch_dir, sf0001):
    path = os.path.join(scratch_dir, "daily")
    full = batch.daily_client_counts_merge(spark, sf0001, table_path=path)
    want = sorted(map(tuple, full.collect()))
    day = want[0][0].isoformat()
    again = batch.daily_client_counts_merge(spark, sf0001, dates=[day], table_path=path)
    assert sorted(map(tuple, again.collect())) == want
    total = spark.read.parquet(path).agg(F.sum("count")).collect()[0][0]
    assert total == batch.total_requests(spark, sf0001).collect()[0].requests


def test_dashboard_refresh_touches_only_its_date(spark, scratch_dir, sf0001):
    root = os.path.join(scratch_dir, "dash")
    days = [r.log_date for r in batch.pv_uv_by_day(spark, sf0001).orderBy("log_date").collect()]
    first, second = days[0].isoformat(), days[-1].isoformat()
    batch.dashboard_refresh_for_date(spark, sf0001, first, root)
    before = sorted(map(tuple, spark.read.parquet(f"{root}/pv_uv_by_day").collect()))
    summary = batch.dashboard_refresh_for_date(spark, sf0001, second, root).collect()
    assert {r.panel for r in summary} == set(batch.DAILY_PANELS)
    after = sorted(map(tuple, spark.read.parquet(f"{root}/pv_uv_by_day").collect()))
    assert [r for r in after if r[-1].isoformat() == first] == before
    batch.dashboard_refresh_for_date(spark, sf0001, first, root)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/pv_uv_by_day").collect())) == after
    want = {r.log_date: (r.pv, r.uv) for r in batch.pv_uv_by_day(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{root}/pv_uv_by_day").collect():
        assert (r.pv, r.uv) == want[r.log_date]


def test_daily_merge_in_any_order_equals_one_merge(spark, scratch_dir, sf0001):
    whole = sorted(map(tuple, batch.daily_client_counts_merge(
        spark, sf0001, table_path=os.path.join(scratch_dir, "whole")).collect()))
    days = sorted({r[0].isoformat() for r in whole}, reverse=True)
    path = os.path.join(scratch_dir, "by-day")
    for day in days + days[:2]:
        merged = batch.daily_client_counts_merge(spark, sf0001, dates=[day], table_path=path)
    assert sorted(map(tuple, merged.collect())) == whole
