"""Top-n and global ranking without funnelling all rows through one task.

* ``top_n`` keeps the first n rows of one total order. Spark plans it as
  ``TakeOrderedAndProject``: every task keeps its own n best rows and only
  those reach the final merge.
* ``top_n_per_group`` keeps the first n rows of every group. Spark inserts
  a partial ``WindowGroupLimit`` before the shuffle, so even a group holding
  a third of all rows sends at most n rows per task.
* ``with_global_rank`` numbers every row 1..N in a total order. It sorts by
  range partitioning, numbers rows inside each sorted partition and adds the
  row counts of the partitions before it; only one row per partition is
  aggregated on the side, never the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order`` with their position 1..n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of ``order`` within each group, ranked 1..n."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its position 1..N in ``order``, which must be total.

    The numbered, sorted rows are checkpointed so that the per-partition
    counts and the final numbering see the very same partitions. The result
    keeps that sorted partition order (the join with the offsets is a
    broadcast join, which preserves the order of its streamed side), so
    writing it produces files in rank order without another sort.
    """
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    index = F.col("_row_id") - F.shiftleft(part, _INDEX_BITS)
    with_part = numbered.withColumn("_part", part).withColumn("_index", index)
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    # One row per partition of the sorted data: bounded by the partition count.
    ranked = with_part.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_index") + 1).cast("int")
    ).drop("_row_id", "_part", "_index", "_offset")
