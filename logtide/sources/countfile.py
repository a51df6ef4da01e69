"""Headerless key/count text files, the hand-over format between jobs.

Each line is ``key SEP count``. Files are written from a sorted DataFrame,
so the part files, read in name order, hold the rows in that order; there
is no funnel into one writer task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def write_counts(
    counts: DataFrame, path: str, key: str = "ip", sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Writes ``key SEP count`` lines in the DataFrame's current order.

    An existing folder is an error unless the caller asks for another mode.
    """
    text = F.concat(F.col(key), F.lit(sep), F.col("count").cast("string")).alias("value")
    counts.select(text).write.mode(mode).option("lineSep", "\n").text(path)


def read_counts(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """ip, count rows of a count file; a line that does not fit fails the job.

    Lines are split at their last separator, so the address is read byte for
    byte, the empty address stays the empty string and no quoting applies.
    A line without a separator or with a count that is not a whole number
    raises an error in the task that reads it instead of being skipped.
    """
    pattern = "(?s)^(.*)" + re.escape(sep) + r"(-?[0-9]+)\z"
    text = F.col("value")
    fits = text.rlike(pattern)
    count = F.regexp_extract(text, pattern, 2).try_cast("bigint")
    checked = F.when(fits & count.isNotNull(), count).otherwise(
        F.raise_error(F.concat(F.lit("count file line does not fit (ip, count): "), text))
    )
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract(text, pattern, 1).alias("ip"), checked.cast("bigint").alias("count")
    )
