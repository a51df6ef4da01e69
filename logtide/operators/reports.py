"""Counting and ranking reports over requests.

Inputs are DataFrames of requests as :func:`logtide.operators.parse.requests`
returns them (well-formed, each line once) or client counts as
:func:`client_counts` returns them. Every report is a hash aggregation, so
Spark combines partial counts inside each task before the shuffle and a hot
key (one client sending a third of all lines) costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import logline
from logtide.functions.ipaddr import subnet24
from logtide.operators.ranking import top_n, top_n_per_group


def client_counts(client_lines: DataFrame) -> DataFrame:
    """ip, count: lines per client address (malformed lines included)."""
    return client_lines.groupBy("ip").agg(F.count(F.lit(1)).alias("count"))


def total_requests(parsed: DataFrame) -> DataFrame:
    """lines, requests, malformed over parsed distinct lines."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("well_formed")).alias("requests"),
    ).select("lines", "requests", (F.col("lines") - F.col("requests")).alias("malformed"))


def method_counts(reqs: DataFrame) -> DataFrame:
    """method_name, count: requests per method (quotes already stripped)."""
    return reqs.groupBy(F.col("method").alias("method_name")).agg(F.count(F.lit(1)).alias("count"))


def status_counts(reqs: DataFrame) -> DataFrame:
    """status_code, count: requests per status."""
    return reqs.groupBy(F.col("status").alias("status_code")).agg(F.count(F.lit(1)).alias("count"))


def method_status_matrix(reqs: DataFrame) -> DataFrame:
    """method, status, count over requests."""
    return reqs.groupBy("method", "status").agg(F.count(F.lit(1)).alias("count"))


def top_clients(counts: DataFrame, n: int = 20) -> DataFrame:
    """The n clients with most lines, ties by address bytes; ranked 1..n."""
    return top_n(counts, [F.desc("count"), F.asc("ip")], n).select("ip", "count", "rank")


def pv_by_time_of_day(reqs: DataFrame, minutes: int = 60) -> DataFrame:
    """minute_of_day, pv: requests per period of the logged day."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("minutes must divide 1440")
    ts = F.col("local_ts")
    minute_of_day = (F.floor((F.hour(ts) * 60 + F.minute(ts)) / minutes) * minutes).cast("int")
    return reqs.groupBy(minute_of_day.alias("minute_of_day")).agg(F.count(F.lit(1)).alias("pv"))


def abnormal_resources(reqs: DataFrame, normal: Iterable[int] = (200,)) -> DataFrame:
    """resource, status, count for statuses outside ``normal``."""
    normal = list(normal)
    kept = reqs.where(~F.col("status").isin(normal)) if normal else reqs
    return kept.groupBy("resource", "status").agg(F.count(F.lit(1)).alias("count"))


def peak_time_points(reqs: DataFrame, n: int = 20, grain: str = "second") -> DataFrame:
    """month, time_point, pv, rank: the n busiest time points of every month."""
    if grain not in ("second", "minute", "hour"):
        raise ValueError("grain must be second, minute or hour")
    point = logline.wall_clock_text(F.col("local_ts"), logline.GRAIN_WIDTH[grain])
    counted = (
        reqs.groupBy(point.alias("time_point"))
        .agg(F.count(F.lit(1)).alias("pv"))
        .withColumn("month", F.substring("time_point", 1, 7))
    )
    ranked = top_n_per_group(counted, ["month"], [F.desc("pv"), F.asc("time_point")], n)
    return ranked.select("month", "time_point", "pv", "rank")


def top_resources(reqs: DataFrame, n: int = 20) -> DataFrame:
    """resource, count, rank: the n most requested resources, ties by resource bytes."""
    counted = reqs.groupBy("resource").agg(F.count(F.lit(1)).alias("count"))
    return top_n(counted, [F.desc("count"), F.asc("resource")], n).select("resource", "count", "rank")


def peak_minutes_per_day(reqs: DataFrame, n: int = 5) -> DataFrame:
    """log_date, minute, pv, rank: the n busiest minutes of each logged day."""
    minute = logline.wall_clock_text(F.col("local_ts"), 16)
    counted = (
        reqs.groupBy(minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("pv"))
        .withColumn("log_date", F.to_date(F.substring("minute", 1, 10)))
    )
    ranked = top_n_per_group(counted, ["log_date"], [F.desc("pv"), F.asc("minute")], n)
    return ranked.select("log_date", "minute", "pv", "rank")


def top_resources_per_day(reqs: DataFrame, n: int = 10) -> DataFrame:
    """log_date, resource, count, rank: the n most requested resources of each day."""
    counted = reqs.groupBy("log_date", "resource").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counted, ["log_date"], [F.desc("count"), F.asc("resource")], n)
    return ranked.select("log_date", "resource", "count", "rank")


def client_activity_span(reqs: DataFrame) -> DataFrame:
    """ip, requests, first_ts, last_ts, active_days per client."""
    return reqs.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("log_date").cast("int").alias("active_days"),
    )


def new_clients_by_day(reqs: DataFrame) -> DataFrame:
    """log_date, active, new_clients, returning.

    Works on distinct (ip, log_date) pairs, at most one per client and day,
    so the window over a client's days stays small even for a hot client.
    """
    days = reqs.select("ip", "log_date").distinct()
    first_day = F.min("log_date").over(Window.partitionBy("ip"))
    flagged = days.withColumn("is_new", F.col("log_date") == first_day)
    return (
        flagged.groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("active"), F.count_if("is_new").alias("new_clients"))
        .withColumn("returning", F.col("active") - F.col("new_clients"))
    )


def pv_uv_by_day(reqs: DataFrame) -> DataFrame:
    """log_date, pv, uv: requests and distinct clients per day."""
    return reqs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv")
    )


def pv_by_hour(reqs: DataFrame) -> DataFrame:
    """hour_start, pv, clients: requests and distinct clients per wall-clock hour."""
    return reqs.groupBy(logline.hour_start(F.col("local_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("clients")
    )


def status_class(status):
    """'1xx' to '5xx' for statuses 100 to 599, else 'other'."""
    return F.when(
        (status >= 100) & (status <= 599),
        F.concat(F.floor(status / 100).cast("string"), F.lit("xx")),
    ).otherwise(F.lit("other"))


def status_class_by_hour(reqs: DataFrame) -> DataFrame:
    """hour_start, status_class, requests, share of the hour."""
    counted = reqs.groupBy(
        logline.hour_start(F.col("local_ts")).alias("hour_start"),
        status_class(F.col("status")).alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("requests"))
    hour_total = F.sum("requests").over(Window.partitionBy("hour_start"))
    return counted.withColumn("share", F.col("requests") / hour_total)


def error_rate_by_resource(reqs: DataFrame) -> DataFrame:
    """resource, requests, client_errors, server_errors, server_error_rate."""
    status = F.col("status")
    return (
        reqs.groupBy("resource")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if((status >= 400) & (status <= 499)).alias("client_errors"),
            F.count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        )
        .withColumn("server_error_rate", F.col("server_errors") / F.col("requests"))
    )


def _bytes_sum():
    return F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")


def bytes_by_day(reqs: DataFrame) -> DataFrame:
    """log_date, requests, bytes, no_bytes."""
    return reqs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("requests"),
        _bytes_sum().alias("bytes"),
        F.count_if(F.col("bytes").isNull()).alias("no_bytes"),
    )


def top_clients_by_bytes(reqs: DataFrame, n: int = 20) -> DataFrame:
    """ip, bytes, requests, rank: the n clients that received most bytes."""
    per_client = reqs.groupBy("ip").agg(
        _bytes_sum().alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return top_n(per_client, [F.desc("bytes"), F.asc("ip")], n).select("ip", "bytes", "requests", "rank")


def bytes_stats_by_status(reqs: DataFrame) -> DataFrame:
    """status, requests, sized and min, max, sum, mean of bytes."""
    return reqs.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("sized"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.sum("bytes").cast("bigint").alias("sum_bytes"),
        F.avg("bytes").alias("avg_bytes"),
    )


def path_of(resource):
    """The resource before its first '?'."""
    return F.substring_index(resource, "?", 1)


def extension_of(resource):
    """Lower-cased text after the last '.' of the last path segment, or ''."""
    name = F.substring_index(path_of(resource), "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def pv_by_resource_type(reqs: DataFrame) -> DataFrame:
    """extension, pv, bytes per file extension of the path."""
    return reqs.groupBy(extension_of(F.col("resource")).alias("extension")).agg(
        F.count(F.lit(1)).alias("pv"), _bytes_sum().alias("bytes")
    )


def top_paths(reqs: DataFrame, n: int = 20) -> DataFrame:
    """path, count, rank: the n most requested paths without query strings."""
    counted = reqs.groupBy(path_of(F.col("resource")).alias("path")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_n(counted, [F.desc("count"), F.asc("path")], n).select("path", "count", "rank")


def pv_by_subnet(clients: DataFrame) -> DataFrame:
    """subnet, pv, clients over per-address counts carrying a non-NULL ``ip_num``.

    clients counts distinct address numbers, so texts that spell the same
    address differently count once.
    """
    return clients.groupBy(subnet24(F.col("ip_num")).alias("subnet")).agg(
        F.sum("count").cast("bigint").alias("pv"), F.count_distinct("ip_num").alias("clients")
    )


def request_times(log: DataFrame, business_date: str | None = None) -> DataFrame:
    """id, time_stamp: row key and epoch seconds of every well-formed request.

    With ``business_date`` the seconds place each request's logged time of
    day on that date in its own offset, as ``request_times_pinned_date``
    does; ``log`` then also needs local_ts and utc_offset.
    """
    wf = log.where(F.col("well_formed"))
    if business_date is None:
        stamp = F.unix_seconds("ts")
    else:
        stamp = pinned_seconds(F.col("local_ts"), F.col("utc_offset"), business_date)
    return wf.select(F.col("row_key").alias("id"), stamp.alias("time_stamp"))


def offset_seconds(utc_offset):
    """Seconds east of UTC of a '+HHMM' offset."""
    sign = F.when(F.substring(utc_offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(utc_offset, 2, 2).cast("int")
    mins = F.substring(utc_offset, 4, 2).cast("int")
    return sign * (hours * 3600 + mins * 60)


def request_times_pinned_date(reqs: DataFrame, business_date: str = "2013-05-30") -> DataFrame:
    """source, byte_offset, time_stamp with the logged time of day on one date.

    The wall-clock time of day is placed on ``business_date`` in the line's
    own offset, so requests of different days line up by time of day.
    """
    stamp = pinned_seconds(F.col("local_ts"), F.col("utc_offset"), business_date)
    return reqs.select("source", "byte_offset", stamp.alias("time_stamp"))


def pinned_seconds(local_ts, utc_offset, business_date: str):
    """Epoch seconds of the time of day of ``local_ts`` on ``business_date`` at ``utc_offset``."""
    second_of_day = F.hour(local_ts) * 3600 + F.minute(local_ts) * 60 + F.second(local_ts)
    day_start = F.unix_date(F.lit(business_date).cast("date")).cast("bigint") * 86400
    return (day_start + second_of_day - offset_seconds(utc_offset)).cast("bigint")


# Combined Log Format adds a quoted referrer and a quoted user agent at the end.
# Inside the quotes, a quote is written with a backslash before it.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_COMBINED_TAIL = "(?s)" + _QUOTED + " " + _QUOTED + r"\z"


def user_agent_counts(lines: DataFrame) -> DataFrame:
    """user_agent, requests, clients over combined-format lines.

    ``lines`` has (source, byte_offset, line) rows, copies included. A line
    counts when its trimmed text ends with a quoted referrer and a quoted
    user agent; the agent is kept byte for byte ('-' when the client sent
    none). Clients are distinct first tokens. Agent and client are taken in
    the scan tasks, and only combined-format lines are deduplicated.
    """
    text = logline.trimmed(F.col("line"))
    tagged = lines.select(
        "source", "byte_offset",
        F.when(text.rlike(_COMBINED_TAIL), F.regexp_extract(text, _COMBINED_TAIL, 2)).alias("user_agent"),
        logline.first_token(F.col("line")).alias("ip"),
    ).where(F.col("user_agent").isNotNull()).distinct()
    return tagged.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients")
    )


# Log files are named <server>-<nnn>.access.log; the server is the part before the number.
_SERVER_OF_FILE = r"([^/]+)-[0-9]+\.[^/]*$"


def server_of(source):
    """The log server named by a file path, or the whole file name when it has no number part."""
    name = F.substring_index(source, "/", -1)
    server = F.regexp_extract(source, _SERVER_OF_FILE, 1)
    return F.when(server != "", server).otherwise(name)


def status_counts_by_server(reqs: DataFrame) -> DataFrame:
    """server, status, requests: well-formed requests per log server and status."""
    return reqs.groupBy(server_of(F.col("source")).alias("server"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
