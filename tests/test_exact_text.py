"""Unusual but legal text: control characters at the end of tokens, quotes in quotes, text after JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.functions import ipaddr, logline, replies
from logtide.operators import approx, reports
from logtide.sources import countfile


def _values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("t"))).collect()]


def test_addresses_end_where_their_digits_end(spark):
    got = _values(spark, ["1.2.3.4", "1.2.3.4\r", "1.2.3.4\x85", "1.2.3.999"], ipaddr.ipv4_number)
    assert got == [16909060, None, None, None]


def test_only_spaces_and_line_ends_are_trimmed(spark):
    assert _values(spark, ["a b \r\n", "a \x85", " a"], logline.trimmed) == ["a b", "a \x85", " a"]


@pytest.mark.parametrize("ip", ["a\rb", "c\x85", ""])
def test_count_files_keep_any_address(spark, scratch_dir, ip):
    path = f"{scratch_dir}/counts"
    spark.createDataFrame([(f"{ip}\t3",)], "value string").write.option("lineSep", "\n").text(path)
    assert [tuple(r) for r in countfile.read_counts(spark, path).collect()] == [(ip, 3)]


def test_a_reply_is_one_json_value_and_nothing_else(spark):
    texts = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1}<html>', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "<html>"]
    assert [bool(v) for v in _values(spark, texts, replies.is_json)] == [True, True, False, False, False, False]


def test_coordinates_are_decimal_numbers(spark):
    assert _values(spark, ["1.5", "-2", "1e2", "1d", "0x1p3", "NaN", ""], replies.finite_number) == [1.5, -2.0, 100.0, None, None, None, None]


def test_user_agents_may_hold_escaped_quotes(spark):
    # A made-up combined-format line.
    line = r'1.2.3.4 - - [01/Mar/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "Odd \"agent\" 1.0"'
    lines = spark.createDataFrame([("f", 0, line)], "source string, byte_offset bigint, line string")
    assert [tuple(r) for r in reports.user_agent_counts(lines).collect()] == [(r'Odd \"agent\" 1.0', 1, 1)]


def test_client_estimates_stay_within_ten_below_a_thousand(spark):
    days = spark.range(40).select(F.date_add(F.lit("2024-03-01").cast("date"), F.col("id").cast("int")).alias("log_date"), (700 + F.col("id") * 7).alias("n"))
    reqs = days.select("log_date", "n", F.explode(F.sequence(F.lit(1), "n")).alias("k")).select("log_date", F.concat_ws(".", F.lit("10"), "log_date", "k").alias("ip"))
    exact = {r.log_date: r.n for r in days.collect()}
    assert all(abs(r.uv_estimate - exact[r.log_date]) <= 10 for r in approx.approx_uv_by_day(reqs).collect())
