"""IPv4 address expressions: text to number, kind, /16 bucket and /24 subnet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated parts of one to three ASCII digits.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# Bits below the lookup bucket: a bucket is one /16 block of 65,536 addresses.
BUCKET_SHIFT = 16
IPV4_MAX = 4294967295


def _octets(ip: Column) -> list[Column]:
    parts = F.split(ip, r"\.")
    return [F.get(parts, i).try_cast("bigint") for i in range(4)]


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted IPv4 text, else NULL.

    IPv6, empty text, junk, spaces and octets above 255 all give NULL.
    """
    a, b, c, d = _octets(ip)
    in_range = (a <= 255) & (b <= 255) & (c <= 255) & (d <= 255)
    return F.when(
        ip.rlike(_DOTTED_QUAD) & in_range,
        a * 16777216 + b * 65536 + c * 256 + d,
    )


def address_kind(ip: Column) -> Column:
    """'ipv4' for a valid dotted address, 'ipv6' when it holds ':', else 'invalid'."""
    return (
        F.when(ipv4_number(ip).isNotNull(), F.lit("ipv4"))
        .when(F.coalesce(ip.contains(":"), F.lit(False)), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )


def bucket_of(ip_num: Column) -> Column:
    """The /16 block holding an address number."""
    return F.shiftright(ip_num, BUCKET_SHIFT)


def subnet24(ip_num: Column) -> Column:
    """'a.b.c.0/24' for an address number, parts without leading zeros."""
    return F.concat_ws(
        ".",
        F.shiftright(ip_num, 24).cast("string"),
        (F.shiftright(ip_num, 16) % 256).cast("string"),
        (F.shiftright(ip_num, 8) % 256).cast("string"),
        F.lit("0/24"),
    )
