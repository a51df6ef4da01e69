"""IPv6 address expressions: any spelling of an address to its 128 bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.ipaddr import ipv4_number

_DOTTED_TAIL = r"^(.*:)([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)\z"
_GROUP = r"^[0-9a-f]{1,4}\z"


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":", -1))


def ipv6_bits(ip: Column) -> Column:
    """The address as 128 digits 0 and 1, else NULL.

    Case, leading zeros, one '::' for groups of zeros and a dotted last part are
    spellings of the same address. Zones, IPv4 addresses and junk give NULL.
    """
    text = F.lower(ip)
    number = ipv4_number(F.regexp_extract(text, _DOTTED_TAIL, 2))
    low, high = F.hex(number % 65536), F.hex(F.shiftright(number, 16))
    dotted = F.concat(F.regexp_extract(text, _DOTTED_TAIL, 1), F.lower(high), F.lit(":"), F.lower(low))
    halves = F.split(F.when(text.contains("."), dotted).otherwise(text), "::", -1)
    first, last = _groups(F.get(halves, 0)), F.coalesce(_groups(F.get(halves, 1)), F.array().cast("array<string>"))
    n_zeros = 8 - F.size(first) - F.size(last)
    # '::' stands for one group at least.
    fits = F.when(F.size(halves) == 1, n_zeros == 0).otherwise((F.size(halves) == 2) & (n_zeros >= 1))
    fits = fits & F.forall(F.concat(first, last), lambda g: g.rlike(_GROUP))
    groups = F.concat(first, F.array_repeat(F.lit("0"), F.greatest(n_zeros, F.lit(0))), last)
    return F.when(fits, F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), ""))


def prefix_length(network: Column) -> Column:
    """The number from 0 to 128 behind the slash of a network, else NULL."""
    text = F.regexp_extract(network, r"(?s)^[^/]*/([0-9]{1,3})\z", 1)
    length = F.when(text != "", text.cast("int"))
    return F.when(length <= 128, length)
