"""Load validation: per-file line accounting, late lines, repeated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import logline
from logtide.operators.parse import LINE_KEY, with_parsed_fields

# A path segment naming the delivery day of a log file: dt=YYYY-MM-DD.
_FOLDER_DATE = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def log_quality_by_source(lines: DataFrame) -> DataFrame:
    """Per source: lines, repeated_rows, well_formed, malformed, blank, first_ts, last_ts.

    Rows are first combined per (source, byte_offset), counting copies, and
    then per source; both steps are partial aggregations, so a large file
    never gathers its rows in one task.
    """
    parsed = with_parsed_fields(lines).select(
        *LINE_KEY,
        "well_formed",
        (logline.trimmed(F.col("line")) == "").alias("blank"),
        F.when(F.col("well_formed"), F.col("ts")).alias("good_ts"),
    )
    # Copies of a line agree on every parsed value, so those are grouping keys.
    per_line = parsed.groupBy(*LINE_KEY, "well_formed", "blank", "good_ts").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_line.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if("well_formed").alias("well_formed"),
        F.count_if(~F.col("well_formed")).alias("malformed"),
        F.count_if("blank").alias("blank"),
        F.min("good_ts").alias("first_ts"),
        F.max("good_ts").alias("last_ts"),
    )


def folder_date(source):
    """The date of the 'dt=YYYY-MM-DD' segment of a path, NULL when absent or invalid."""
    text = F.regexp_extract(source, _FOLDER_DATE, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def late_arriving_lines(reqs: DataFrame) -> DataFrame:
    """source, byte_offset, file_date, log_date, days_late for misplaced requests."""
    dated = reqs.select("source", "byte_offset", folder_date(F.col("source")).alias("file_date"), "log_date")
    return dated.where(
        F.col("file_date").isNotNull() & (F.col("file_date") != F.col("log_date"))
    ).select(
        "source", "byte_offset", "file_date", "log_date",
        F.datediff("file_date", "log_date").alias("days_late"),
    )


def duplicate_request_lines(lines: DataFrame) -> DataFrame:
    """line, occurrences, sources for trimmed non-blank texts seen on two or more lines.

    ``lines`` are raw rows, copies included; the text is trimmed in the scan
    tasks and each (source, byte_offset) is then kept once.
    """
    texts = lines.select(
        *LINE_KEY, logline.trimmed(F.col("line")).alias("line")
    ).where(F.col("line") != "").distinct()
    return (
        texts.groupBy("line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source").alias("sources"))
        .where(F.col("occurrences") >= 2)
    )
