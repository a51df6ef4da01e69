"""Physical plans: no Python in the hot path, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from logtide.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    batch.total_requests, batch.method_status_matrix, batch.visit_sessions, batch.pv_by_province,
    batch.decode_isp_replies, batch.isp_enrichment_load, batch.top_resources_per_day,
])
def test_no_python_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(batch.decode_isp_replies(spark, sf0001))
    assert "ReadSchema: struct<ip:string,requested_at:timestamp,http_status:int,body:string>" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(batch.top_resources_per_day(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(batch.top_clients_by_bytes(spark, sf0001))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_line_deduplication_is_a_hash_aggregate(spark, sf0001):
    plan = _plan(batch.pv_by_time_of_day(spark, sf0001))
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<source:string,byte_offset:bigint,line:string>" in plan


def test_visits_do_not_read_the_log_twice(spark, sf0001):
    plan = _plan(batch.visit_sessions(spark, sf0001))
    assert plan.count("FileScan parquet") == 0
