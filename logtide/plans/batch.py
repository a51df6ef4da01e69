"""Batch jobs over the log tables, one function per report or load.

Every job takes the Spark session and the folder holding the tables
(``access_lines``, ``ip_ranges``, ``isp_replies``, ``location_replies``,
``cities`` as ``<name>.parquet``) plus its own parameters, and returns the
result as a lazy DataFrame. Jobs that also write (count files, the log
table, relational tables, quarantine folders) take their destinations as
arguments and otherwise use a fresh folder below the session's checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.ipaddr import ipv4_number
from logtide.operators import approx, geo, panels, parse, quality, ranking, replies, reports, sessions
from logtide.session import app_folder, path_version, run_folder
from logtide.sources import countfile, jdbc, logtable, logtext, snapshots, tables, verbatim


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_lines(spark, tables_dir)


def _requests(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return parse.requests(_lines(spark, tables_dir), columns)


def _client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_counts(parse.client_lines(_lines(spark, tables_dir)))


def _results_url(spark: SparkSession, url: str | None) -> str:
    """The given JDBC URL, or one embedded result database per application."""
    return url or jdbc.derby_url(app_folder(spark, "results-db"))


# ---------------------------------------------------------------- parsing


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw line as typed Common Log Format fields."""
    return parse.parse_access_log(_lines(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines that are not well-formed requests, with the reason; also appended to a quarantine folder if given.

    The quarantine folder accumulates across runs; the returned rows are
    those of this run.
    """
    bad = parse.malformed_lines(_lines(spark, tables_dir))
    found = run_folder(spark, "malformed")
    bad.write.parquet(found)
    rows = spark.read.parquet(found)
    if quarantine_path:
        rows.write.mode("append").parquet(quarantine_path)
    return rows


def total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lines, requests and malformed over the distinct lines of the log."""
    lines = _lines(spark, tables_dir)
    flagged = parse.distinct_lines(
        parse.with_parsed_fields(lines).select(*parse.LINE_KEY, "well_formed")
    )
    return reports.total_requests(flagged)


# ---------------------------------------------------------------- clients


def client_request_counts(spark: SparkSession, tables_dir: str, counts_path: str | None = None) -> DataFrame:
    """Lines per client address; also written as a tab-separated file in address order.

    The rows returned are read back from the written file, so the log is
    deduplicated and counted once.
    """
    counts = _client_counts(spark, tables_dir)
    path = counts_path or run_folder(spark, "client-counts")
    countfile.write_counts(counts.orderBy("ip"), path)
    return countfile.read_counts(spark, path)


def sorted_client_counts(
    spark: SparkSession,
    tables_dir: str,
    sep: str = "\t",
    counts_path: str | None = None,
    sorted_path: str | None = None,
) -> DataFrame:
    """The count file rewritten by count descending, ties by address, with ranks."""
    counts_path = counts_path or run_folder(spark, "client-counts")
    client_request_counts(spark, tables_dir, counts_path)
    counts = countfile.read_counts(spark, counts_path)
    ranked = ranking.with_global_rank(counts, [F.desc("count"), F.asc("ip")])
    countfile.write_counts(ranked, sorted_path or run_folder(spark, "sorted-counts"), sep=sep)
    return ranked.select("ip", "count", "rank")


def top_clients(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n clients with the most lines, as handed to the lookup jobs."""
    return reports.top_clients(_client_counts(spark, tables_dir), n)


def client_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, first and last instant, and number of active logged days."""
    reqs = _requests(spark, tables_dir, "ip", "ts", "log_date")
    return reports.client_activity_span(reqs)


def new_clients_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day: active clients, those seen for the first time, and returning ones."""
    return reports.new_clients_by_day(_requests(spark, tables_dir, "ip", "log_date"))


def visit_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Each client's requests grouped into visits split at pauses longer than ``gap_minutes``."""
    reqs = _requests(spark, tables_dir, "ip", "ts", "resource")
    return sessions.visit_sessions(reqs, gap_minutes)


def pv_by_subnet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per IPv4 /24 network, to spot heavy networks.

    Requests are first counted per address text; the address number is an
    aggregate of that step, so the test for a valid IPv4 address runs once
    per client after the shuffle instead of being pushed down and parsed
    again for every raw line.
    """
    per_ip = _requests(spark, tables_dir, "ip").groupBy("ip").agg(
        F.count(F.lit(1)).alias("count"), F.max(ipv4_number(F.col("ip"))).alias("ip_num")
    )
    return reports.pv_by_subnet(per_ip.where(F.col("ip_num").isNotNull()))


def status_counts_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code and log server (from the file name), to spot one failing server."""
    return reports.status_counts_by_server(_requests(spark, tables_dir, "status"))


def user_agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and clients per user agent of combined-format lines, to tell crawlers from people."""
    return reports.user_agent_counts(_lines(spark, tables_dir))


def top_clients_by_bytes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n clients that received the most bytes, with their request counts."""
    return reports.top_clients_by_bytes(_requests(spark, tables_dir, "ip", "bytes"), n)


# ---------------------------------------------------------------- requests


def method_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (method, status): the cross table behind the method and status panels."""
    return reports.method_status_matrix(_requests(spark, tables_dir, "method", "status"))


def pv_by_time_of_day(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Requests per period of ``minutes`` of the logged day, summed over all days."""
    return reports.pv_by_time_of_day(_requests(spark, tables_dir, "local_ts"), minutes)


def abnormal_resources(spark: SparkSession, tables_dir: str, normal: Iterable[int] = (200,)) -> DataFrame:
    """Requests per (resource, status) for statuses outside the ``normal`` set."""
    return reports.abnormal_resources(_requests(spark, tables_dir, "resource", "status"), normal)


def peak_time_points(spark: SparkSession, tables_dir: str, n: int = 20, grain: str = "second") -> DataFrame:
    """The n busiest time points of every month at a grain of second, minute or hour."""
    return reports.peak_time_points(_requests(spark, tables_dir, "local_ts"), n, grain)


def top_resources(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n most requested resources, query strings included."""
    return reports.top_resources(_requests(spark, tables_dir, "resource"), n)


def peak_minutes_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n busiest minutes of every logged day."""
    return reports.peak_minutes_per_day(_requests(spark, tables_dir, "local_ts"), n)


def top_resources_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most requested resources of every logged day."""
    return reports.top_resources_per_day(_requests(spark, tables_dir, "log_date", "resource"), n)


def pv_by_resource_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per file extension of the requested path."""
    return reports.pv_by_resource_type(_requests(spark, tables_dir, "resource", "bytes"))


def top_paths(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n most requested paths, query strings removed."""
    return reports.top_paths(_requests(spark, tables_dir, "resource"), n)


def pv_uv_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per logged day."""
    return reports.pv_uv_by_day(_requests(spark, tables_dir, "log_date", "ip"))


def pv_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per hour of the logged wall clock."""
    return reports.pv_by_hour(_requests(spark, tables_dir, "local_ts", "ip"))


def status_class_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status class (2xx, 4xx, ...) and hour with each class's share of the hour."""
    return reports.status_class_by_hour(_requests(spark, tables_dir, "local_ts", "status"))


def error_rate_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resource: requests, client errors, server errors and the server-error rate."""
    return reports.error_rate_by_resource(_requests(spark, tables_dir, "resource", "status"))


def bytes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day: requests, bytes sent and requests without a byte count."""
    return reports.bytes_by_day(_requests(spark, tables_dir, "log_date", "bytes"))


def bytes_stats_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: requests, sized requests and min, max, sum and mean of bytes."""
    return reports.bytes_stats_by_status(_requests(spark, tables_dir, "status", "bytes"))


def request_times_pinned_date(spark: SparkSession, tables_dir: str, business_date: str = "2013-05-30") -> DataFrame:
    """Epoch seconds of every request with its time of day placed on ``business_date``."""
    reqs = _requests(spark, tables_dir, "local_ts", "utc_offset")
    return reports.request_times_pinned_date(reqs, business_date)


def approx_uv_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact requests and approximate distinct clients per logged day (HyperLogLog++)."""
    return approx.approx_uv_by_day(_requests(spark, tables_dir, "log_date", "ip"))


def approx_bytes_percentiles_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of response size per resource."""
    return approx.approx_bytes_percentiles_by_resource(_requests(spark, tables_dir, "resource", "bytes"))


def approx_top_resources(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Every resource holding at least ``share`` of all requests, with its count."""
    return approx.approx_top_resources(_requests(spark, tables_dir, "resource"), share)


# ---------------------------------------------------------------- load quality


def log_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, re-read rows, well-formed, malformed and blank lines and time range."""
    return quality.log_quality_by_source(_lines(spark, tables_dir))


def late_arriving_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines whose logged date differs from their folder's delivery date."""
    return quality.late_arriving_lines(_requests(spark, tables_dir, "log_date"))


def duplicate_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur on two or more lines, with their number of files."""
    return quality.duplicate_request_lines(_lines(spark, tables_dir))


def shard_log_lines(spark: SparkSession, tables_dir: str, n: int = 5, path: str | None = None) -> DataFrame:
    """The distinct lines cut into n text files of similar size."""
    lines = parse.distinct_lines(_lines(spark, tables_dir))
    return logtext.shard_log_lines(spark, lines, path or run_folder(spark, "shards"), n)


# ---------------------------------------------------------------- geography


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ip_ranges(spark, tables_dir)


def validate_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted, out-of-space, duplicate-id and overlapping rows of the range dimension."""
    return geo.validate_ip_ranges(_ranges(spark, tables_dir))


def client_geo_by_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client with country, area, province, city, county and operator of its range."""
    return geo.geo_by_ranges(_client_counts(spark, tables_dir), _ranges(spark, tables_dir))


def client_location_by_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client with province, city and coordinates of its range."""
    return geo.location_by_ranges(_client_counts(spark, tables_dir), _ranges(spark, tables_dir))


def pv_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and clients per province ('XX' for unmatched clients)."""
    return geo.pv_and_clients(client_geo_by_ranges(spark, tables_dir), "province")


def isp_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and clients per province and network operator."""
    return geo.pv_and_clients(client_geo_by_ranges(spark, tables_dir), "province", "isp")


def pv_by_isp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and clients per network operator."""
    return geo.pv_and_clients(client_geo_by_ranges(spark, tables_dir), "isp")


def pv_geo_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and clients from country down to city, with subtotals and a grand total."""
    return geo.pv_geo_rollup(client_geo_by_ranges(spark, tables_dir))


def top_clients_per_province(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n clients with the most lines in every province."""
    located = client_geo_by_ranges(spark, tables_dir)
    ranked = ranking.top_n_per_group(located, ["province"], [F.desc("count"), F.asc("ip")], n)
    return ranked.select("province", "ip", "count", "rank")


def unmatched_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients in no range, with their counts and the kind of address."""
    return geo.unmatched_clients(_client_counts(spark, tables_dir), _ranges(spark, tables_dir))


def _requests_by_province(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    reqs = _requests(spark, tables_dir, "ip", *columns)
    return geo.province_of_requests(reqs, _ranges(spark, tables_dir))


def pv_by_province_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests and distinct clients per province.

    Requests are first counted per (day, client); only those rows are
    located, and a client is one row of its day, so clients = rows.
    """
    per_client = (
        _requests(spark, tables_dir, "log_date", "ip")
        .groupBy("log_date", "ip").agg(F.count(F.lit(1)).alias("count"))
    )
    located = geo.province_of_requests(per_client, _ranges(spark, tables_dir))
    return geo.pv_and_clients(located, "log_date", "province")


def hourly_pv_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per province and hour of the day, summed over all days."""
    per_client = (
        _requests(spark, tables_dir, "local_ts", "ip")
        .groupBy("ip", F.hour("local_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    located = geo.province_of_requests(per_client, _ranges(spark, tables_dir))
    return located.groupBy("province", "hour_of_day").agg(F.sum("count").cast("bigint").alias("pv"))


def approx_clients_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact requests and approximate distinct clients per province."""
    located = _requests_by_province(spark, tables_dir)
    return approx.approx_clients_by_province(located)


# ---------------------------------------------------------------- replies


def decode_isp_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored operator reply decoded, 'XX' and code -1 for failures."""
    return replies.decode_isp_replies(tables.isp_replies(spark, tables_dir))


def decode_location_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored location reply decoded, 'XX' and NULL coordinates for failures."""
    return replies.decode_location_replies(tables.location_replies(spark, tables_dir))


def _isp_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = replies.latest_isp_reply(decode_isp_replies(spark, tables_dir))
    return replies.isp_enrichment(_client_counts(spark, tables_dir), latest)


def _location_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = replies.latest_location_reply(decode_location_replies(spark, tables_dir))
    return replies.location_enrichment(_client_counts(spark, tables_dir), latest)


def isp_enrichment_load(
    spark: SparkSession, tables_dir: str, url: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Clients with city, province and operator; (city, province, isp, count) appended to table ip.

    The per-client rows are checkpointed once, so the relational write and
    the returned rows do not each deduplicate the log again.
    """
    enriched = _isp_enrichment(spark, tables_dir).checkpoint(eager=True)
    jdbc.write_jdbc(
        enriched.select("city", "province", "isp", "count"), _results_url(spark, url), "ip",
        mode="overwrite" if overwrite else "append",
    )
    return enriched


def location_enrichment_load(
    spark: SparkSession, tables_dir: str, url: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Clients with province, city and coordinates; (province, city, lon, lat) appended to table address.

    The per-client rows are checkpointed once, as in ``isp_enrichment_load``.
    """
    enriched = _location_enrichment(spark, tables_dir).checkpoint(eager=True)
    jdbc.write_jdbc(
        enriched.select("province", "city", "lon", "lat"), _results_url(spark, url), "address",
        mode="overwrite" if overwrite else "append",
    )
    return enriched


def client_geo_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client with both lookup services' answers side by side.

    The client counts are computed once and both latest-reply tables are
    joined to them, so the log is deduplicated and shuffled a single time.
    """
    isp = _isp_enrichment(spark, tables_dir)
    latest_loc = replies.latest_location_reply(decode_location_replies(spark, tables_dir))
    both = replies.location_enrichment(isp.withColumnsRenamed(
        {"province": "isp_province", "city": "isp_city"}), latest_loc)
    return both.select(
        "ip", "count", F.col("isp_province").alias("province"), F.col("isp_city").alias("city"),
        "isp", F.col("province").alias("loc_province"), F.col("city").alias("loc_city"), "lon", "lat",
    )


def _merge_cache(spark: SparkSession, decoded: DataFrame, cache_path: str, pick) -> DataFrame:
    """Merges decoded replies into the latest cache version and stores the next one.

    The merge is a maximum per address, so merging the same replies again,
    or in another split or order, yields the same cache.
    """
    current = snapshots.read_latest(spark, cache_path)
    merged_input = decoded if current is None else current.unionByName(decoded)
    return snapshots.write_next(spark, cache_path, pick(merged_input))


def isp_reply_cache_upsert(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Newest successful operator reply per address, merged into a cache folder."""
    decoded = decode_isp_replies(spark, tables_dir)
    path = cache_path or run_folder(spark, "isp-cache")
    return _merge_cache(spark, decoded, path, replies.isp_reply_cache).select(*replies.ISP_DECODED)


def location_reply_cache_upsert(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Newest successful location reply per address, merged into a cache folder."""
    decoded = decode_location_replies(spark, tables_dir)
    path = cache_path or run_folder(spark, "location-cache")
    return _merge_cache(spark, decoded, path, replies.location_reply_cache).select(
        *replies.LOCATION_DECODED
    )


def client_reply_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and page views with a successful, failed or missing reply per lookup service."""
    counts = _client_counts(spark, tables_dir)
    isp_cache = replies.isp_reply_cache(decode_isp_replies(spark, tables_dir))
    loc_cache = replies.location_reply_cache(decode_location_replies(spark, tables_dir))
    return replies.reply_outcomes(
        counts, {"isp": (isp_cache, F.col("code") == 0), "location": (loc_cache, F.col("ok"))}
    )


def isp_reply_range_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched clients whose cached operator reply names another province or operator."""
    located = client_geo_by_ranges(spark, tables_dir)
    cache = replies.isp_reply_cache(decode_isp_replies(spark, tables_dir))
    return replies.range_disagreements(located, cache)


def pv_by_map_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and clients per rounded map point of the location lookups."""
    located = _location_enrichment(spark, tables_dir).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    cells = located.withColumn("lon_cell", F.round("lon", 2)).withColumn("lat_cell", F.round("lat", 2))
    return geo.pv_and_clients(cells, "province", "city", "lon_cell", "lat_cell")


# ---------------------------------------------------------------- log table and result tables

DEFAULT_LOG_TABLE = "access_log"


def bulk_load_log_table(
    spark: SparkSession,
    tables_dir: str,
    load_id: str = "initial",
    table: str = DEFAULT_LOG_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Parses the raw lines and replaces one load of the partitioned log table."""
    location = location or _log_table_location(spark, table)
    rows = logtable.bulk_load(spark, _lines(spark, tables_dir), table, location, load_id)
    return rows.select(*logtable.LOG_TABLE_COLUMNS, "load_id")


def _log_table_location(spark: SparkSession, table: str) -> str:
    """The folder of an existing log table, else a fresh folder for a new one."""
    if spark.catalog.tableExists(table):
        current = logtable.table_location(spark, table)
        if current:
            return current
    return run_folder(spark, table)


def stored_requests(
    spark: SparkSession, tables_dir: str, *columns: str, dates: Iterable[dt.date | str] | None = None, table: str = DEFAULT_LOG_TABLE,
) -> DataFrame:
    """Well-formed requests from the log table; with ``dates``, only their partitions are read."""
    load_id = stored_load(spark, tables_dir, table=table)
    rows = logtable.scan_log_table(spark, table, [*columns, "log_date", "well_formed"], load_id).where("well_formed")
    if dates is not None:
        rows = rows.where(F.col("log_date").isin([F.lit(d).cast("date") for d in dates]))
    return rows.select("log_date", *columns)


def text_log_load(
    spark: SparkSession, paths: str | list[str], source: Column | None = None, load_id: str = "initial",
    table: str | None = None, location: str | None = None,
) -> DataFrame:
    """Reads plain text log files and stores the ten tokens of every line untouched, with a key.

    ``source`` names a line's file for its key; see ``read_numbered_lines``. Without a
    ``table``, this run gets one of its own.
    """
    table = table or f"verbatim_log_{uuid.uuid4().hex}"
    lines = logtext.read_numbered_lines(spark, paths, source)
    return verbatim.load_verbatim(spark, lines, table, location or _log_table_location(spark, table), load_id)


def stored_load(spark: SparkSession, tables_dir: str, load_id: str | None = None, table: str = DEFAULT_LOG_TABLE) -> str:
    """The load of the log table to report on; the raw lines are loaded only if it is not there.

    Without a ``load_id``, the load is named after the state of the raw lines, so jobs
    over the same lines share one load and new lines get their own.
    """
    load_id = load_id or f"lines-{path_version(spark, tables.table_path(tables_dir, 'access_lines'))}"
    if load_id not in logtable.load_ids(spark, table):
        bulk_load_log_table(spark, tables_dir, load_id, table)
    return load_id


def request_time_export(
    spark: SparkSession,
    tables_dir: str,
    load_id: str | None = None,
    table: str = DEFAULT_LOG_TABLE,
    url: str | None = None,
    overwrite: bool = False,
    business_date: str | None = None,
    writers: int = 8,
) -> DataFrame:
    """Row key and epoch second of every well-formed request, appended to table time.

    ``business_date`` pins every request's time of day to one date, for
    dashboards that compare times of day across days; by default the logged
    date is used. The requests come from the log table (see ``stored_load``). ``writers`` connections write the rows; they are dealt out
    after the scan, which keeps its own number of tasks.
    """
    load_id = stored_load(spark, tables_dir, load_id, table)
    columns = ["row_key", "ts", "local_ts", "utc_offset", "well_formed"]
    log = logtable.scan_log_table(spark, table, columns, load_id)
    times = reports.request_times(log, business_date)
    jdbc.write_jdbc(
        times.repartition(writers, "row_key"), _results_url(spark, url), "time",
        mode="overwrite" if overwrite else "append", num_partitions=writers,
    )
    return times


def _count_by_sql(spark: SparkSession, table: str, load_id: str, column: str, alias: str) -> DataFrame:
    return spark.sql(
        f"SELECT {column} AS {alias}, count(*) AS count FROM {table} "
        f"WHERE well_formed AND load_id = :load_id GROUP BY {column}",
        args={"load_id": load_id},
    )


def method_counts_load(
    spark: SparkSession,
    tables_dir: str,
    load_id: str | None = None,
    table: str = DEFAULT_LOG_TABLE,
    url: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Well-formed requests per method from the log table, appended to table http_method."""
    load_id = stored_load(spark, tables_dir, load_id, table)
    counts = _count_by_sql(spark, table, load_id, "method", "method_name")
    jdbc.write_jdbc(counts, _results_url(spark, url), "http_method", mode="overwrite" if overwrite else "append")
    return counts


def status_counts_load(
    spark: SparkSession,
    tables_dir: str,
    load_id: str | None = None,
    table: str = DEFAULT_LOG_TABLE,
    url: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Well-formed requests per status from the log table, appended to table http_status."""
    load_id = stored_load(spark, tables_dir, load_id, table)
    counts = _count_by_sql(spark, table, load_id, "status", "status_code")
    jdbc.write_jdbc(counts, _results_url(spark, url), "http_status", mode="overwrite" if overwrite else "append")
    return counts


def daily_client_counts_merge(
    spark: SparkSession,
    tables_dir: str,
    dates: Iterable[str] | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Per-day, per-client counts merged into a table partitioned by day.

    A run replaces the partitions of the days it computes (dynamic partition
    overwrite) and keeps all other days, so reloading a day never adds its
    counts twice. ``dates`` limits a run to some days; by default all days. Each of
    them also gets a row with count 0 and no client, which readers skip, so that a
    day that has lost its requests loses its rows.
    """
    dates = None if dates is None else list(dates)
    reqs = stored_requests(spark, tables_dir, "ip", "bytes", dates=dates)
    counts = reqs.groupBy("log_date", "ip").agg(
        F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")
    )
    marks = spark.createDataFrame([(str(d),) for d in dates or []], "log_date string")
    counts = counts.unionByName(marks.selectExpr("CAST(log_date AS DATE) AS log_date", "CAST(NULL AS STRING) AS ip", "0L AS count", "0L AS bytes"))
    path = table_path or run_folder(spark, "daily-client-counts")
    (
        counts.hint("rebalance", "log_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(path)
    )
    schema = "ip STRING, count BIGINT, bytes BIGINT, log_date DATE"
    return spark.read.schema(schema).parquet(path).where("count > 0").select("log_date", "ip", "count", "bytes")


def read_city_names(
    spark: SparkSession, url: str, table: str = "city", num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """city_id, name, province of a relational city table, read in parallel ranges of city_id."""
    rows = jdbc.read_jdbc(spark, url, table, "city_id", num_partitions, properties)
    return rows.select(
        F.col("city_id").cast("bigint").alias("city_id"), F.col("name"), F.col("province")
    )


# ---------------------------------------------------------------- dashboard refresh

DAILY_PANELS = (
    "pv_uv_by_day", "bytes_by_day", "pv_by_province_by_day", "isp_by_province_by_day", "top_resources_per_day",
    "abnormal_resources_by_day", "method_counts_by_day", "peak_minutes_per_day", "pv_by_hour", "status_class_by_hour",
    "daily_client_counts", "pv_by_replied_operator", "pv_by_map_point",
)


def dashboard_refresh_for_date(
    spark: SparkSession,
    tables_dir: str,
    log_date: str | None = None,
    dashboard_root: str | None = None,
) -> DataFrame:
    """Recomputes every per-day dashboard table for one log date and overwrites only that date.

    Each panel is a Parquet table with a folder for each log_date, of which only
    that of ``log_date`` is replaced, also if the date has no requests any more. The
    requests come from that date's partition of the log table and are checkpointed
    once. Places come from the ranges, and for two panels from stored lookup
    replies. By default the latest logged date is refreshed. Returns one row per
    panel: panel, log_date, rows written.
    """
    if log_date is None:
        day = stored_requests(spark, tables_dir).agg(F.max("log_date")).first()[0]
        if day is None:
            raise ValueError("the log has no well-formed request")
    else:
        day = dt.date.fromisoformat(log_date)
    reqs = stored_requests(spark, tables_dir, "ip", "local_ts", "method", "resource", "status", "bytes", dates=[day]).checkpoint(eager=True)
    per_client = reqs.groupBy("log_date", "ip").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    counts = per_client.select("ip", "count")
    located = geo.geo_by_ranges(counts, _ranges(spark, tables_dir)).checkpoint(eager=True)
    operators = replies.isp_enrichment(counts, replies.latest_isp_reply(decode_isp_replies(spark, tables_dir)))
    places = replies.location_enrichment(counts, replies.latest_location_reply(decode_location_replies(spark, tables_dir)))
    tables_of_day = {
        "pv_uv_by_day": reports.pv_uv_by_day(reqs),
        "bytes_by_day": reports.bytes_by_day(reqs),
        "pv_by_province_by_day": geo.pv_and_clients(located, "province"),
        "isp_by_province_by_day": geo.pv_and_clients(located, "province", "isp"),
        "top_resources_per_day": reports.top_resources_per_day(reqs),
        "abnormal_resources_by_day": reports.abnormal_resources(reqs),
        "method_counts_by_day": reports.method_counts(reqs),
        "peak_minutes_per_day": reports.peak_minutes_per_day(reqs),
        "pv_by_hour": reports.pv_by_hour(reqs),
        "status_class_by_hour": reports.status_class_by_hour(reqs),
        "daily_client_counts": per_client,
        "pv_by_replied_operator": geo.pv_and_clients(operators, "province", "isp"),
        "pv_by_map_point": geo.pv_and_clients(places.where("lon IS NOT NULL AND lat IS NOT NULL"), "province", "city", "lon", "lat"),
    }
    root = dashboard_root or run_folder(spark, "dashboard")
    written = []
    for name in DAILY_PANELS:
        path = f"{root}/{name}/log_date={day}"
        tables_of_day[name].drop("log_date").write.mode("overwrite").parquet(path)
        written.append((name, day, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "panel string, log_date date, rows bigint")


def dashboard_all_panels(
    spark: SparkSession,
    tables_dir: str,
    dates: Iterable[dt.date] | None = None,
    dashboard_root: str | None = None,
) -> DataFrame:
    """Refreshes the dashboard panels of the given dates, by default of all, and returns all panels.

    Refreshing dates in any order and number gives the same panels; see ``operators.panels``.
    """
    root = dashboard_root or run_folder(spark, "panels")
    dates = None if dates is None else list(dates)
    reqs = stored_requests(spark, tables_dir, "ip", "local_ts", "method", "status", "resource", dates=dates)
    panels.refresh_panels(reqs, _ranges(spark, tables_dir), root, dates)
    return panels.read_panels(spark, root)
