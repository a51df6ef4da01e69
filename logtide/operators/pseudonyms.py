"""A copy of the log that can be shared: lasting pseudonyms for clients and users, no query strings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.reports import path_of

_BLOCK = 64  # bytes that SHA-256 takes at once


def pseudonyms(reqs: DataFrame, secret: str, columns: dict[str, str]) -> DataFrame:
    """Replaces texts by keyed hashes (HMAC-SHA-256); ``columns`` maps new columns to those they hide.

    Equal texts of a column get equal pseudonyms under the same secret. Without the
    secret, hashing all addresses that exist does not lead back to one. The two keys
    made from the secret come from a scalar subquery and so stay out of printed plans.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    keys = reqs.sparkSession.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()

    def hidden(name: str, text: Column) -> Column:
        said = F.concat(F.lit(f"{name}\0"), text).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, said), 256))), 256)

    return reqs.withColumns({new: hidden(new, F.col(old)) for new, old in columns.items()}).drop(*columns.values())


def shareable_requests(reqs: DataFrame, secret: str) -> DataFrame:
    """source, byte_offset, ts, client, user, method, path, status, bytes of well-formed requests."""
    named = pseudonyms(reqs, secret, {"client": "ip", "user": "auth_user"})
    return named.select("source", "byte_offset", "ts", "client", "user", "method", path_of(F.col("resource")).alias("path"), "status", "bytes")
