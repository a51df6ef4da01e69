"""Locating client addresses in the IPv4 range dimension.

The lookup is a left outer range join: an address matches the range with
``ip_start <= ip_num <= ip_end``. A bare range condition would make Spark
fall back to a nested-loop join, so every range is exploded into the /16
blocks it covers and the join gets the block number as an equality key.
Ranges do not overlap, so at most one range matches an address and the
join keeps exactly one row per input row.

Spark chooses by size whether the exploded ranges are sent to every task; there are
at most ranges + 65,536 of them, as ranges that do not overlap cover the space once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.ipaddr import (
    BUCKET_SHIFT, IPV4_MAX, address_kind, bucket_of, ipv4_number,
)
from logtide.functions.replies import UNKNOWN

RANGE_ATTRIBUTES = ["country", "area", "province", "city", "county", "isp", "lon", "lat"]
GEO_TEXT = ["country", "area", "province", "city", "county", "isp"]

# Keys over which rows without an IPv4 address are spread in the lookup join.
NO_ADDRESS_KEYS = 1024

_LAST_BUCKET = (IPV4_MAX >> BUCKET_SHIFT)


class InvalidRangesError(ValueError):
    """The range dimension has inverted, out-of-space or overlapping rows."""


def _clamped_bucket(value: Column) -> Column:
    return F.least(F.greatest(F.shiftright(value, BUCKET_SHIFT), F.lit(0)), F.lit(_LAST_BUCKET))


def explode_to_buckets(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it covers), with the block as ``bucket``."""
    first = _clamped_bucket(F.col("ip_start"))
    last = _clamped_bucket(F.col("ip_end"))
    return ranges.where(F.col("ip_start") <= F.col("ip_end")).withColumn(
        "bucket", F.explode(F.sequence(first, last))
    )


def _single_problems(r: DataFrame) -> DataFrame:
    """range_id and problem of ranges that are wrong by themselves or share their id."""
    inverted = r.where(F.col("ip_start") > F.col("ip_end")).select("range_id", F.lit("inverted").alias("problem"))
    outside = r.where(
        (F.col("ip_start") < 0) | (F.col("ip_end") < 0)
        | (F.col("ip_start") > IPV4_MAX) | (F.col("ip_end") > IPV4_MAX)
    ).select("range_id", F.lit("out_of_space").alias("problem"))
    duplicate = (
        r.groupBy("range_id").count().where(F.col("count") > 1)
        .select("range_id", F.lit("duplicate_id").alias("problem"))
    )
    return inverted.unionByName(outside).unionByName(duplicate)


def validate_ip_ranges(ranges: DataFrame) -> DataFrame:
    """range_id, problem, other_range_id for every defect of the dimension.

    Overlaps are found without comparing all pairs: two closed intervals
    overlap exactly when the start of one lies inside the other, so each
    range start is looked up like an address, in its own /16 block only.
    Two ranges with the same start find each other twice and are reported once.
    """
    r = ranges.select("range_id", "ip_start", "ip_end")
    singles = _single_problems(r).withColumn("other_range_id", F.lit(None).cast("bigint"))

    points = r.where(F.col("ip_start") <= F.col("ip_end")).select(
        F.col("range_id").alias("b_id"),
        F.col("ip_start").alias("b_start"),
        F.col("ip_end").alias("b_end"),
        _clamped_bucket(F.col("ip_start")).alias("bucket"),
    )
    covers = explode_to_buckets(r).select(
        F.col("range_id").alias("a_id"), F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"), "bucket",
    )
    same_row = (
        (F.col("a_id") == F.col("b_id")) & (F.col("a_start") == F.col("b_start"))
        & (F.col("a_end") == F.col("b_end"))
    )
    overlaps = (
        points.join(covers, "bucket")
        .where(F.col("b_start").between(F.col("a_start"), F.col("a_end")) & ~same_row)
        .select(
            F.least("a_id", "b_id").alias("range_id"),
            F.lit("overlap").alias("problem"),
            F.greatest("a_id", "b_id").alias("other_range_id"),
        )
    )
    return singles.unionByName(overlaps.distinct())


def _overlapping(ranges: DataFrame) -> DataFrame:
    """range_id of every range that begins before an earlier one of its /16 block has ended."""
    earlier = Window.partitionBy("bucket").orderBy("ip_start", "ip_end", "range_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = explode_to_buckets(ranges).withColumn("reach", F.max("ip_end").over(earlier))
    return rows.where(F.col("ip_start") <= F.col("reach")).select("range_id", F.lit("overlap").alias("problem"))


def require_valid_ranges(ranges: DataFrame) -> None:
    """Fails when the dimension is not fit for the lookup joins.

    The answer is a global aggregate, so the check is one small job however many
    problems there are, and overlaps are found in one sorted pass.
    """
    r = ranges.select("range_id", "ip_start", "ip_end")
    problems = _single_problems(r).union(_overlapping(r))
    found = problems.agg(F.count(F.lit(1)).alias("n"), F.first(F.concat_ws(":", "range_id", "problem")).alias("example")).first()
    if found.n:
        raise InvalidRangesError(f"ip_ranges has {found.n} problem rows, for example {found.example}")


def attach_ranges(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    attributes: Sequence[str] = RANGE_ATTRIBUTES,
    validate: bool = True,
) -> DataFrame:
    """``df`` plus ``range_id`` and ``attributes`` of the range holding its address.

    Rows whose address is not a valid IPv4 text or lies in no range keep NULL
    in the added columns. The dimension is checked first unless ``validate`` is
    false, because an overlap would duplicate rows. The join is on the /16 block;
    Spark broadcasts the dimension or not, by its size in bytes. ``df`` may be a
    stream.
    """
    if validate:
        require_valid_ranges(ranges)
    exploded = explode_to_buckets(ranges.select("range_id", "ip_start", "ip_end", *attributes))
    # Addresses that are not IPv4 get the number -1, which lies in no valid
    # range, and one of many blocks that no range has. A NULL here would let Spark
    # infer IS NOT NULL filters from the join condition and push the address
    # parsing down to the raw lines, where it would run again for every line.
    keyed = df.withColumn("_ip_num", F.coalesce(ipv4_number(F.col(ip_col)), F.lit(-1).cast("bigint")))
    nowhere = -1 - F.pmod(F.xxhash64(F.col(ip_col)), F.lit(NO_ADDRESS_KEYS))
    keyed = keyed.withColumn("_bucket", F.when(F.col("_ip_num") >= 0, bucket_of(F.col("_ip_num"))).otherwise(nowhere))
    inside = (F.col("_bucket") == F.col("bucket")) & F.col("_ip_num").between(F.col("ip_start"), F.col("ip_end"))
    return keyed.join(exploded, inside, "left").drop("_ip_num", "_bucket", "bucket", "ip_start", "ip_end")


def geo_by_ranges(counts: DataFrame, ranges: DataFrame, keep: Sequence[str] = (), **kwargs) -> DataFrame:
    """ip, range_id, country, area, province, city, county, isp, count per client, and columns to ``keep``.

    Unmatched clients get 'XX' for the six texts; NULL county or isp of a
    matched range stays NULL.
    """
    located = attach_ranges(counts, ranges, attributes=GEO_TEXT, **kwargs)
    matched = F.col("range_id").isNotNull()
    texts = [F.when(matched, F.col(c)).otherwise(F.lit(UNKNOWN)).alias(c) for c in GEO_TEXT]
    return located.select("ip", "range_id", *texts, "count", *keep)


def location_by_ranges(counts: DataFrame, ranges: DataFrame, **kwargs) -> DataFrame:
    """ip, range_id, province, city, lon, lat, count per client."""
    located = attach_ranges(counts, ranges, attributes=["province", "city", "lon", "lat"], **kwargs)
    matched = F.col("range_id").isNotNull()
    return located.select(
        "ip", "range_id",
        F.when(matched, F.col("province")).otherwise(F.lit(UNKNOWN)).alias("province"),
        F.when(matched, F.col("city")).otherwise(F.lit(UNKNOWN)).alias("city"),
        "lon", "lat", "count",
    )


def province_of_requests(reqs: DataFrame, ranges: DataFrame, **kwargs) -> DataFrame:
    """Requests with the province of their address, 'XX' when unmatched."""
    located = attach_ranges(reqs, ranges, attributes=["province"], **kwargs)
    province = F.when(F.col("range_id").isNotNull(), F.col("province")).otherwise(F.lit(UNKNOWN))
    return located.withColumn("province", province).drop("range_id")


def pv_and_clients(geo: DataFrame, *keys: str) -> DataFrame:
    """pv = sum of count and clients = number of client rows per key."""
    return geo.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("clients")
    )


def pv_geo_rollup(geo: DataFrame) -> DataFrame:
    """level, country, area, province, city, pv, clients with every subtotal."""
    rolled = geo.rollup("country", "area", "province", "city").agg(
        F.sum("count").cast("bigint").alias("pv"),
        F.count(F.lit(1)).alias("clients"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per column, the last column lowest; level counts kept columns.
    level = (
        F.when(F.col("_gid") == 0, 4).when(F.col("_gid") == 1, 3).when(F.col("_gid") == 3, 2)
        .when(F.col("_gid") == 7, 1).otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"), "country", "area", "province", "city", "pv", "clients"
    )


def unmatched_clients(counts: DataFrame, ranges: DataFrame, **kwargs) -> DataFrame:
    """ip, count, kind for clients in no range."""
    located = attach_ranges(counts, ranges, attributes=[], **kwargs)
    return located.where(F.col("range_id").isNull()).select(
        "ip", "count", address_kind(F.col("ip")).alias("kind")
    )
