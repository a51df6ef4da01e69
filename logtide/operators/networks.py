"""Locating IPv6 clients in nested networks: the narrowest network that holds an address counts.

A network of length n holds the addresses that share its first n bits. There are at
most 129 lengths, so an address is looked up once for each length that occurs, by an
equality join on the length and the leading bits, and the longest match is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.ipaddr6 import ipv6_bits, prefix_length
from logtide.functions.replies import UNKNOWN

NETWORK_TEXT = ["country", "province", "city", "isp"]


def usable_networks(networks: DataFrame) -> DataFrame:
    """``length``, ``prefix`` (leading bits) and attributes of each network; of equal ones, the smallest ``net_id``."""
    parsed = networks.select(
        prefix_length(F.col("network")).alias("length"), ipv6_bits(F.substring_index("network", "/", 1)).alias("bits"),
        F.struct("net_id", *NETWORK_TEXT).alias("net"),
    )
    keyed = parsed.where("length IS NOT NULL AND bits IS NOT NULL").select("length", F.expr("left(bits, length)").alias("prefix"), "net")
    return keyed.groupBy("length", "prefix").agg(F.min("net").alias("net"))


def geo_by_networks(counts: DataFrame, networks: DataFrame) -> DataFrame:
    """ip, net_id, country, province, city, isp, count of every IPv6 client.

    ``counts`` has one row per ``ip``; other addresses are left out. Clients in no
    network get a NULL ``net_id`` and 'XX'; what a network does not say stays NULL.
    """
    nets = usable_networks(networks).checkpoint()
    lengths = sorted(r.length for r in nets.select("length").distinct().collect())
    # A generator picks the clients, since a filter on their bits would be pushed down to the raw lines.
    bits = ipv6_bits(F.col("ip"))
    clients = counts.where(F.col("ip").contains(":")).select("ip", "count", F.explode(F.filter(F.array(bits), lambda b: b.isNotNull())).alias("bits"))
    # Without networks, one length that none has keeps the clients.
    tries = F.explode(F.array(*(F.lit(n) for n in lengths or [-1]))).alias("length")
    tried = clients.select("ip", "count", "bits", tries).select("ip", "count", "length", F.expr("left(bits, length)").alias("prefix"))
    found = tried.join(nets, ["length", "prefix"], "left")
    best = found.groupBy("ip", "count").agg(F.max(F.when(F.col("net").isNotNull(), F.struct("length", "net"))).alias("best"))
    texts = [F.when(F.col("best").isNotNull(), F.col(f"best.net.{c}")).otherwise(F.lit(UNKNOWN)).alias(c) for c in NETWORK_TEXT]
    return best.select("ip", F.col("best.net.net_id").alias("net_id"), *texts, "count")
