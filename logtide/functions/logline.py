"""Column expressions that turn one raw access-log line into typed fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation and never leaves the JVM.

A line is split on every single space, keeping empty tokens, after trailing
spaces, CR and LF are removed; quoting is not interpreted, so a line with a
space inside its request has more than ten tokens and counts as malformed.
The ten Common Log Format positions are::

    ip ident auth_user [time_text utc_offset] "method resource protocol" status bytes
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logged clock: 30/May/2013:23:59:58, English month abbreviations.
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
# Logged clock followed by its offset: 30/May/2013:23:59:58 +0800.
CLF_TIME_ZONE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_TIME_TEXT_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_OFFSET_SHAPE = r"^[+-][0-9]{4}\z"
_DIGITS = r"^[0-9]+\z"

PARSED_COLUMNS = [
    "ip", "ident", "auth_user", "time_text", "utc_offset", "method", "resource",
    "protocol", "status", "bytes", "n_fields", "ts", "local_ts", "well_formed",
]


def trimmed(line: Column) -> Column:
    """The line without its trailing spaces, CR and LF."""
    return F.rtrim(line, F.lit(" \r\n"))


def tokens(line: Column) -> Column:
    """Tokens of the trimmed line split on every single space, empties kept."""
    return F.split(trimmed(line), " ", -1)


def first_token(line: Column) -> Column:
    """Text before the first space of the trimmed line (the client address).

    A line without a space gives the whole trimmed line, so blank lines give ''.
    """
    return F.substring_index(trimmed(line), " ", 1)


def _dash_to_null(tok: Column) -> Column:
    return F.when(tok != F.lit("-"), tok)


def _digits_or_null(tok: Column, type_name: str) -> Column:
    return F.when(tok.rlike(_DIGITS), tok.try_cast(type_name))


def event_time(time_text: Column, utc_offset: Column) -> Column:
    """The true instant of a logged time and offset; NULL when either is invalid."""
    shaped = time_text.rlike(_TIME_TEXT_SHAPE) & utc_offset.rlike(_OFFSET_SHAPE)
    return F.when(
        shaped,
        F.try_to_timestamp(F.concat_ws(" ", time_text, utc_offset), F.lit(CLF_TIME_ZONE_FORMAT)),
    )


def wall_clock(time_text: Column, ts: Column) -> Column:
    """The logged wall clock as TIMESTAMP_NTZ, only where the instant is valid."""
    return F.when(ts.isNotNull(), F.to_timestamp_ntz(time_text, F.lit(CLF_TIME_FORMAT)))


def parsed_fields(line: Column) -> list[Column]:
    """All parsed columns of PARSED_COLUMNS, in that order, for one line.

    The expressions share the split of the line; Catalyst evaluates it once
    per row through common subexpression elimination.
    """
    toks = tokens(line)

    def tok(i: int) -> Column:
        return F.get(toks, i)

    time_text = F.regexp_replace(tok(3), r"^\[", "")
    utc_offset = F.regexp_replace(tok(4), r"\]$", "")
    ts = event_time(time_text, utc_offset)
    status = _digits_or_null(tok(8), "int")
    n_fields = F.size(toks)
    return [
        tok(0).alias("ip"),
        _dash_to_null(tok(1)).alias("ident"),
        _dash_to_null(tok(2)).alias("auth_user"),
        time_text.alias("time_text"),
        utc_offset.alias("utc_offset"),
        F.translate(tok(5), '"', "").alias("method"),
        tok(6).alias("resource"),
        F.translate(tok(7), '"', "").alias("protocol"),
        status.alias("status"),
        _digits_or_null(tok(9), "bigint").alias("bytes"),
        n_fields.alias("n_fields"),
        ts.alias("ts"),
        wall_clock(time_text, ts).alias("local_ts"),
        ((n_fields == 10) & ts.isNotNull() & status.isNotNull()).alias("well_formed"),
    ]


VERBATIM_COLUMNS = [
    "ip", "ident", "auth_user", "time_text", "utc_offset", "method", "resource", "protocol", "status", "bytes",
]


def verbatim_fields(line: Column) -> list[Column]:
    """The first ten tokens of a line as they stand, with brackets, quotes and '-', and ``n_fields``.

    Tokens that a line lacks are NULL.
    """
    toks = tokens(line)
    return [F.get(toks, i).alias(name) for i, name in enumerate(VERBATIM_COLUMNS)] + [F.size(toks).alias("n_fields")]


def malformed_reason(n_fields: Column, ts: Column) -> Column:
    """Why a line is not a well-formed request (call only on malformed lines)."""
    return (
        F.when(n_fields != 10, F.lit("field_count"))
        .when(ts.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("bad_status"))
    )


def log_date(local_ts: Column) -> Column:
    """Calendar date of the logged wall clock."""
    return F.to_date(local_ts)


def wall_clock_text(local_ts: Column, width: int) -> Column:
    """The wall clock as 'yyyy-MM-dd HH:mm:ss' cut to ``width`` characters.

    Casting TIMESTAMP_NTZ to string does not pass through the session time
    zone, unlike date_format, so the logged clock is kept exactly.
    """
    return F.substring(local_ts.cast("string"), 1, width)


GRAIN_WIDTH = {"second": 19, "minute": 16, "hour": 13, "day": 10, "month": 7}


def hour_start(local_ts: Column) -> Column:
    """The wall clock with minutes and seconds set to zero, as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.concat(wall_clock_text(local_ts, 13), F.lit(":00:00")))
