"""Typed access-log rows from raw lines.

A line is one distinct (source, byte_offset): blocks that were read twice
repeat whole rows, and those copies count once, while equal text at another
offset is another request. Deduplication is a hash shuffle on that key with
partial aggregation, so copies within a task collapse before the shuffle;
the helpers below parse and project first so that only the columns a job
needs cross it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import logline

LINE_KEY = ["source", "byte_offset"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, byte_offset).

    Rows equal in (source, byte_offset) are whole copies, and every other
    column is the line or a function of it, so a plain DISTINCT gives one row
    per key. It is planned as a hash aggregation on grouping keys alone,
    which combines copies inside each task before the shuffle, where
    deduplicating on the key with ``first`` values would need a sort.
    """
    return lines.distinct()


def with_parsed_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the parsed columns of a line column to every row."""
    return df.select("*", *logline.parsed_fields(F.col(line_col)))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """source, byte_offset and the typed fields of every distinct line.

    Malformed lines are kept with well_formed false; nothing is dropped.
    """
    # Parsing runs before the shuffle, in the scan tasks, where parallelism
    # follows the input splits; after the shuffle, adaptive execution may
    # coalesce the small deduplicated partitions and leave few tasks to parse.
    parsed = with_parsed_fields(lines).select(*LINE_KEY, *logline.PARSED_COLUMNS)
    return distinct_lines(parsed)


def requests(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Well-formed requests, each distinct line once, projected on ``columns``.

    ``columns`` may name parsed fields plus ``log_date``. Only the key, the
    flag and these columns cross the deduplicating shuffle. The flag is an
    aggregate of each line's copies and is tested after the shuffle on
    purpose: a filter on a parsed field (or on a grouping key) would be
    pushed below the projection and parse every line a second time.
    """
    wanted = list(dict.fromkeys(columns))
    parsed = with_parsed_fields(lines)
    if "log_date" in wanted:
        parsed = parsed.withColumn("log_date", logline.log_date(F.col("local_ts")))
    cols = [c for c in wanted if c != "well_formed"]
    projected = parsed.select(*LINE_KEY, "well_formed", *cols)
    flagged = projected.groupBy(*LINE_KEY, *cols).agg(F.max("well_formed").alias("well_formed"))
    return flagged.where(F.col("well_formed")).select(*LINE_KEY, *wanted)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that is not a well-formed request, with the reason.

    Only these lines cross the shuffle. They are picked by a generator, which a
    filter would not do in one pass: it would be pushed below the parse and run
    the parse a second time.
    """
    reason = logline.malformed_reason(F.col("n_fields"), F.col("ts")).alias("reason")
    bad = F.when(~F.col("well_formed"), F.array(F.struct("line", "n_fields", reason)))
    return with_parsed_fields(lines).select(*LINE_KEY, F.explode(bad).alias("bad")).select(*LINE_KEY, "bad.*").distinct()


def client_lines(lines: DataFrame) -> DataFrame:
    """(source, byte_offset, ip) for every distinct line, malformed ones included."""
    return distinct_lines(
        lines.select(*LINE_KEY, logline.first_token(F.col("line")).alias("ip"))
    )
