"""Batch jobs on how clients use the site: where they are, what they follow, and which are no people.

Every job takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import combined, crawlers, flow, growth, incidents, networks, parse, pseudonyms, reports
from logtide.session import checkpoint_root, run_folder
from logtide.sources import tables


def _requests(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    checkpoint_root(spark)
    return parse.requests(tables.access_lines(spark, tables_dir), columns)


def ipv6_client_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, province, city and operator of every IPv6 client, from nested address networks."""
    checkpoint_root(spark)
    counts = reports.client_counts(parse.client_lines(tables.access_lines(spark, tables_dir)))
    return networks.geo_by_networks(counts, tables.read_table(spark, tables_dir, "ip6_networks"))


def crawler_clients(spark: SparkSession, tables_dir: str, span_minutes: float = 60, limit: int = 60) -> DataFrame:
    """Clients whose request rate or robots.txt fetches mark them as crawlers, with their share of page views."""
    return crawlers.crawler_clients(_requests(spark, tables_dir, "ip", "ts", "resource"), span_minutes, limit)


def server_error_incidents(spark: SparkSession, tables_dir: str, minutes: int = 10, share: float = 0.1) -> DataFrame:
    """Periods in which at least a tenth of the requests got a server error."""
    return incidents.server_error_incidents(_requests(spark, tables_dir, "ip", "ts", "status", "resource"), minutes, share)


def visit_page_flow(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Steps from page to page over all visits, and where visits end."""
    return flow.page_flow(_requests(spark, tables_dir, "ip", "ts", "resource"), gap_minutes)


def top_referrers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent referring pages of each logged day."""
    return combined.top_referrers(tables.access_lines(spark, tables_dir), n)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to missing resources."""
    return combined.broken_links(tables.access_lines(spark, tables_dir))


def slow_growth_resources(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n resources of each week whose daily requests rose most against the week before."""
    return growth.slow_growth_resources(_requests(spark, tables_dir, "log_date", "resource"), n)


def pseudonymized_log_export(spark: SparkSession, tables_dir: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Writes well-formed requests with pseudonyms for clients and users and without query strings.

    Pass the same ``secret`` to get the same pseudonyms later. Without one, a random
    secret serves this run only, and its copy cannot be linked to others.
    """
    reqs = _requests(spark, tables_dir, "ts", "ip", "auth_user", "method", "resource", "status", "bytes")
    path = path or run_folder(spark, "shareable-log")
    pseudonyms.shareable_requests(reqs, secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.parquet(path)
