"""Resources whose requests rise from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.ranking import top_n_per_group


def slow_growth_resources(reqs: DataFrame, n: int = 20) -> DataFrame:
    """week, resource, previous_daily, daily, rise, rank: the n resources whose daily requests rose most.

    ``reqs`` holds well-formed requests with log_date and resource. Weeks begin on
    Monday. A week counts if each of its days, and of the week before, has requests; one
    that the log covers in part would show false rises. A resource without requests in
    the week before had 0.
    """
    week = F.date_sub(F.next_day("log_date", "Mon"), 7)
    days = reqs.groupBy("log_date", "resource").agg(F.count(F.lit(1)).alias("n")).withColumn("week", week).checkpoint()
    complete = days.groupBy("week").agg(F.count_distinct("log_date").alias("days")).where("days = 7").select("week")
    before = complete.select(F.date_add("week", 7).alias("week"))
    compared = complete.join(before, "week", "left_semi")

    # Each week's count is also the previous count of the week after it.
    both = F.explode(F.array(
        F.struct("week", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("previous")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("previous")),
    ))
    weekly = days.select("resource", both.alias("w")).groupBy("w.week", "resource").agg(F.sum("w.now").alias("now"), F.sum("w.previous").alias("previous"))
    risen = weekly.where("now > previous").join(compared, "week", "left_semi")
    ranked = top_n_per_group(risen, ["week"], [F.desc(F.col("now") - F.col("previous")), F.asc("resource")], n)
    return ranked.select(
        "week", "resource", (F.col("previous") / 7).alias("previous_daily"), (F.col("now") / 7).alias("daily"),
        ((F.col("now") - F.col("previous")) / 7).alias("rise"), "rank",
    )
