"""Reports on combined-format lines, which name the page that a request came from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import logline
from logtide.operators.parse import LINE_KEY
from logtide.operators.ranking import top_n_per_group

# Ten tokens, then the referrer and the user agent in quotes, in which a backslash belongs with what follows it.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_COMBINED = rf"(?s)^((?:[^ ]*+ ){{9}}[^ ]*+) {_QUOTED} {_QUOTED}\z"


def referred_requests(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``referrer`` and parsed ``columns`` of each distinct combined-format line that names a referrer.

    The ten tokens before the referrer must make a well-formed line by themselves. '' and
    '-' name none. Only lines that fit are parsed and shuffled.
    """
    text = logline.trimmed(F.col("line"))
    referrer = F.regexp_extract(text, _COMBINED, 2)
    # A generator, unlike a filter, is not pushed down and matched twice.
    found = F.when(~referrer.isin("", "-"), F.array(F.struct(referrer.alias("referrer"), F.regexp_extract(text, _COMBINED, 1).alias("head"))))
    told = lines.select(*LINE_KEY, F.explode(found).alias("f")).select(*LINE_KEY, "f.referrer", *logline.parsed_fields(F.col("f.head")))
    return told.select(*LINE_KEY, "referrer", "well_formed", *columns).distinct().where("well_formed").drop("well_formed")


def top_referrers(lines: DataFrame, n: int = 10) -> DataFrame:
    """log_date, referrer, count, rank: the n most frequent referrers of each logged day."""
    dated = referred_requests(lines, ["local_ts"]).select(logline.log_date(F.col("local_ts")).alias("log_date"), "referrer")
    counted = dated.groupBy("log_date", "referrer").agg(F.count(F.lit(1)).alias("count"))
    return top_n_per_group(counted, ["log_date"], [F.desc("count"), F.asc("referrer")], n)


def broken_links(lines: DataFrame) -> DataFrame:
    """referrer, resource, hits, clients, first_ts, last_ts of requests that came from a page and found nothing (404)."""
    missing = referred_requests(lines, ["ip", "resource", "status", "ts"]).where("status = 404")
    return missing.groupBy("referrer", "resource").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
