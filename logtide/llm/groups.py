"""Groups of linked rows: candidate links from shared keys, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import run_folder

#: Rows of ids that may be broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder, so that later steps do not compute them again."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_ids(df: DataFrame, ids: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with rows of a few numbers, which are broadcast if they are counted to be few."""
    small = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(ids) if small else ids, on, how)


def first_of_bucket(members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between each node and the smallest node that shares a ``key`` with it.

    ``members`` has the columns ``key`` and ``node``. A bucket of n nodes gives at
    most n - 1 links. Its smallest and largest node come from an aggregate; only the
    members of larger buckets are looked at again.
    """
    ends = members.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("a"), F.count("*").alias("n")).where("a != b")
    ends = stored(ends, "buckets")
    rest = join_ids(members, ends.where("n > 2").select("key", "b"), "key").where("node != b")
    return ends.select("a", "b").union(rest.select(F.col("node").alias("a"), "b")).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether each node links to one other, which links to none."""
    roles = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(links.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 or out = 1 and into = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that links lead to (``root``), for nodes with a link to another.

    Alternates two steps until every node links to its root alone: each node
    hands its larger neighbours, then its smaller ones and itself, to the
    smallest node near it. Chains shrink by half each time. Links of a node are
    never gathered in one row.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(near.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
