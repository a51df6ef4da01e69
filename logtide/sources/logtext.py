"""Raw log files and line shards.

``read_log_lines`` reads any Hadoop file-system path (local, HDFS, object
store) into the same (source, byte_offset, line) rows the log shippers
deliver, so raw files feed every job directly. ``shard_log_lines``
cuts lines into n text files of similar size for upload: a round-robin
repartition balances row counts exactly, in parallel, with no line order
to preserve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import run_folder


def read_log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """source, byte_offset, line for every line of the given files or folders.

    Lines end at LF only (a CR stays in the line). The text source does not
    report where a line starts, so the offset is rebuilt from line lengths:
    inside each split of a file the lines arrive in order, so a running sum
    of (UTF-8 length + 1) over the split gives offsets within it, and a
    running sum of split sizes over a file gives each split's base. Both
    windows are bounded: one by the split size, one by the splits of a file.
    Offsets are exact for valid UTF-8 text; a byte sequence that is not
    valid UTF-8 is read as replacement characters and shifts later offsets.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sized = raw.withColumn("_len", F.octet_length("line") + 1)
    before = Window.partitionBy("source", "_split").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = sized.withColumn("_within", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    splits = sized.groupBy("source", "_split").agg(F.sum("_len").alias("_bytes"))
    earlier = Window.partitionBy("source").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select(
        "source", "_split", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_base")
    )
    located = within.join(bases, ["source", "_split"])
    return located.select(
        "source", (F.col("_base") + F.col("_within")).cast("bigint").alias("byte_offset"), "line"
    )


def read_numbered_lines(spark: SparkSession, paths: str | list[str], source: Column | None = None) -> DataFrame:
    """source, line_number, line for every line of text files; LF, CR and CRLF each end one.

    Numbers start at 0 in each source and do not depend on how Spark splits the files, so
    they name a line for good. A source is a file, or what ``source`` says, such as a
    partition folder whose file names change; its files then follow each other by path.
    Splits are counted on a stored copy, since reading the files twice could split them
    in two ways, and the text itself is never shuffled for its numbers.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    path = F.col("_metadata.file_path")
    folder = run_folder(spark, "numbered-lines")
    spark.read.text(paths).select(
        (path if source is None else source.cast("string")).alias("source"), path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"),
    ).write.parquet(folder)
    lines, split = spark.read.parquet(folder), ["source", "_file", "_split"]
    # A split is read in one go, so its rows have consecutive numbers.
    counted = lines.groupBy(*split).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("source").orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    begins = counted.select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_begin"))
    return lines.join(begins, split).select("source", (F.col("_begin") + F.col("_row")).alias("line_number"), "line")


def shard_log_lines(spark: SparkSession, lines: DataFrame, path: str, n: int = 5) -> DataFrame:
    """Writes the ``line`` column as n text files and returns (shard, line) read back.

    Rows are dealt round-robin into n partitions, so shard sizes are even;
    every line is kept exactly once, equal texts included. Each writer task
    produces the file ``part-<shard>-...``, and the returned rows are read
    from the written files, so they show exactly what was uploaded.
    """
    if n < 1:
        raise ValueError("n must be positive")
    dealt = lines.select("line").repartition(n)
    dealt.write.mode("errorifexists").option("lineSep", "\n").text(path)
    back = spark.read.option("lineSep", "\n").text(path)
    shard = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).cast("int")
    return back.select(shard.alias("shard"), F.col("value").alias("line"))
