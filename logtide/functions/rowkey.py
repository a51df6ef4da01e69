"""Row keys of the log table: '<32 hex>_<ip>_<epoch seconds>'.

The hex part is the MD5 of the line's identity (its file and byte offset),
so the key is unique per line, identical on every reload of the same line,
and spreads consecutive requests of one client over the whole key space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_identity_hash(source: Column, byte_offset: Column) -> Column:
    """32 lower-case hex digits identifying one line of one file."""
    return F.md5(F.concat_ws("\u0000", source, byte_offset.cast("string")))


def row_key(identity_hash: Column, ip: Column, ts: Column) -> Column:
    """The key; the seconds part is empty when the request has no valid time."""
    seconds = F.coalesce(F.unix_seconds(ts).cast("string"), F.lit(""))
    return F.concat(identity_hash, F.lit("_"), F.coalesce(ip, F.lit("")), F.lit("_"), seconds)
