"""IPv6 spellings against the standard library, and the network lookup against a search of all networks."""

from __future__ import annotations

import ipaddress
import os
import random

from pyspark.sql import functions as F

from logtide.functions.ipaddr6 import ipv6_bits, prefix_length
from logtide.operators.networks import geo_by_networks
from logtide.plans import visitors

ODD = [
    "::", "::1", "1::", "2001:DB8::00ff", "2001:0db8:0:0:0:0:0:1", "::ffff:192.0.2.1", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:7", ":1:2:3:4:5:6:7", "1::2::3", ":::", ":", "", "fe80::1%eth0", "12345::", "g::", "1.2.3.4",
    "::1.2.3", "::1.2.3.256", "::1.2.3.4:5", "1:2:3:4:5:6:7:1.2.3.4", " ::1", "::1 ", "::1\n", "1:2:3:4::5:6:7:8", "-",
]


def _address(text: str) -> ipaddress.IPv6Address | None:
    try:
        return None if "%" in text else ipaddress.IPv6Address(text)
    except ValueError:
        return None


def test_bits_equal_the_standard_library(spark):
    deal = random.Random(1)
    made = [ipaddress.IPv6Address(deal.getrandbits(128) & deal.getrandbits(128) & ~(deal.getrandbits(64) << 32)) for _ in range(200)]
    texts = ODD + [str(a) for a in made] + [a.exploded.upper() for a in made]
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", ipv6_bits(F.col("ip")).alias("bits")).collect()
    for ip, bits in rows:
        # The library takes '1:2:3:4:5:6:7::', where '::' stands for one group, as this does.
        assert bits == (format(int(a), "0128b") if (a := _address(ip)) else None), ip


def test_prefix_lengths(spark):
    texts = ["::/0", "::/128", "::/129", "::/", "::", "::/1/2", "::/-1", "::/ 8"]
    rows = spark.createDataFrame([(t,) for t in texts], "n string").select(prefix_length(F.col("n"))).collect()
    assert [r[0] for r in rows] == [0, 128, None, None, None, None, None, None]


def _search(ip: str, networks) -> tuple:
    held = []
    for n in networks:
        address, _, length = n.network.partition("/")
        if (a := _address(address)) is not None and length.isdigit() and int(length) <= 128:
            if int(a) >> (128 - int(length)) == int(_address(ip)) >> (128 - int(length)):
                held.append((-int(length), n.net_id, n))
    if not held:
        return (None, "XX", "XX", "XX", "XX")
    n = min(held, key=lambda x: x[:2])[2]
    return (n.net_id, n.country, n.province, n.city, n.isp)


def test_clients_get_the_narrowest_network(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        networks = spark.read.parquet(os.path.join(folder, "ip6_networks.parquet")).collect()
        got = {r.ip: tuple(r)[1:6] for r in visitors.ipv6_client_geo(spark, folder).collect()}
        assert got == {ip: _search(ip, networks) for ip in got} and got


def test_equal_networks_and_no_networks(spark):
    counts = spark.createDataFrame([("2001:db8::1", 3), ("192.0.2.1", 1), ("a:b", 1)], "ip string, count long")
    rows = [(9, "2001:DB8::/32", "A", "p", None, "i"), (4, "2001:db8:0::/32", "B", None, "c", None), (1, "::/0", "C", "x", "x", "x"), (2, "junk/4", "D", "x", "x", "x")]
    networks = spark.createDataFrame(rows, "net_id long, network string, country string, province string, city string, isp string")
    assert [tuple(r) for r in geo_by_networks(counts, networks).collect()] == [("2001:db8::1", 4, "B", None, "c", None, 3)]
    assert [tuple(r) for r in geo_by_networks(counts, networks.limit(0)).collect()] == [("2001:db8::1", None, "XX", "XX", "XX", "XX", 3)]
