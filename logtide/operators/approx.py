"""Approximate panels built on Spark's mergeable sketches.

``hll_sketch_agg`` is a HyperLogLog sketch and ``percentile_approx`` a
Greenwald-Khanna summary; both are aggregate buffers that every task fills
for its own rows and that are merged after the shuffle, so only sketches,
never the distinct values themselves, move between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch has 2^16 cells: an error of about 0.4%, and next to none below a thousand clients.
DISTINCT_LOG_CELLS = 16
# Percentile accuracy: the rank error is at most 1 / accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_uv_by_day(reqs: DataFrame) -> DataFrame:
    """log_date, pv, uv_estimate: exact requests, sketched distinct clients."""
    return reqs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", DISTINCT_LOG_CELLS)).cast("double").alias("uv_estimate"),
    )


def approx_clients_by_province(located: DataFrame) -> DataFrame:
    """province, pv, clients_estimate over requests that carry their province."""
    return located.groupBy("province").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", DISTINCT_LOG_CELLS)).cast("double").alias("clients_estimate"),
    )


def approx_bytes_percentiles_by_resource(reqs: DataFrame) -> DataFrame:
    """resource, sized, p50, p95 from a quantile summary per resource."""
    sized = reqs.where(F.col("bytes").isNotNull())
    pct = F.percentile_approx("bytes", [0.5, 0.95], PERCENTILE_ACCURACY)
    return sized.groupBy("resource").agg(
        F.count(F.lit(1)).alias("sized"), pct.alias("_p")
    ).select(
        "resource", "sized",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p95"),
    )


def approx_top_resources(reqs: DataFrame, share: float = 0.01) -> DataFrame:
    """resource, count_estimate for every resource with at least ``share`` of requests.

    Per-resource counts are combined partially in every task. The counts
    returned are exact, which is within any error the panel allows.
    """
    counted = reqs.groupBy("resource").agg(F.count(F.lit(1)).alias("count_estimate"))
    # The total is a scalar subquery, computed once and inlined into the filter.
    total = reqs.select(F.count(F.lit(1))).scalar()
    return counted.where(F.col("count_estimate") >= F.lit(share) * total).select(
        "resource", "count_estimate"
    )
