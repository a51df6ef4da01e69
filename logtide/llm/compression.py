"""Quality rules from how well a text compresses.

Repetitive text compresses better than good prose of the same length, and
noise worse. The whole text and its consecutive chunks are compressed with
Zstandard. The ratio of compressed to plain bytes must lie within limits for
that length, because short texts compress less; the limits are learned from
documents that are known to be good.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from logtide.llm.texts import map_texts
from logtide.session import run_folder
from logtide.sources.tables import read_table

CHUNK_BYTES = 4096
#: Share of good texts of a length that may lie beyond either limit, and what is added on each side.
BEYOND, SLACK = 0.002, 0.01
#: Limits for every length where no good texts are known.
ANY_LENGTH = (0.1, 1.5)
#: Largest share of chunks beyond their limits.
BAD_CHUNKS = 0.5
_SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of three."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c"))
    n_repeat = 0
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) < len(windows):
        reach = 0  # the first word that no earlier repeated window covers
        for at, window in enumerate(windows):
            if counts[window] > 1:
                n_repeat += at + 3 - max(at, reach)
                reach = at + 3
    joined = b"".join(words)
    return (
        len(words), len(joined.decode("utf-8", "replace")), len(text) - len(text.translate(_SYMBOLS)),
        sum(lines.values()) - len(lines), n_repeat,
    )


def chunk_ends(n_bytes: int) -> list[int]:
    """Where the chunks of a text end; the last one overlaps the one before it to reach the end of the text."""
    return [*range(CHUNK_BYTES, n_bytes, CHUNK_BYTES), n_bytes] if n_bytes > CHUNK_BYTES else []


def compression_ratios(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each text, its bytes, its compression ratio and those of its chunks.

    A null text counts as empty. A text of at most one chunk has no chunk ratios.
    """

    def make():
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)

        def compute(texts: list[str]) -> list[list]:
            rows = []
            for text in texts:
                data = text.encode("utf-8", "replace")
                chunks = [len(packer.compress(data[end - CHUNK_BYTES : end])) / CHUNK_BYTES for end in chunk_ends(len(data))]
                rows.append((*base_counts(text), len(data), len(packer.compress(data)) / max(1, len(data)), chunks))
            return [list(c) for c in zip(*rows, strict=True)]

        return compute

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")
    fields = [*(StructField(n, LongType()) for n in names), StructField("ratio", DoubleType()), StructField("chunk_ratios", ArrayType(DoubleType()))]
    return map_texts(docs, key, text, fields, make)


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated windows of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def length_class(n_bytes: Column) -> Column:
    """Texts whose lengths have as many binary digits share their limits."""
    return F.length(F.bin(n_bytes)).cast("long")


def ratio_limits(ratios: DataFrame) -> list[tuple[int, float, float]]:
    """Length class, lowest and highest ratio, from the ratios of good texts; one row for each class."""
    found = ratios.where(~base_failed()).groupBy(length_class(F.col("n_bytes")).alias("size")).agg(
        F.percentile_approx("ratio", [BEYOND, 1 - BEYOND], 100_000).alias("ends")
    )
    return sorted((r.size, r.ends[0] - SLACK, r.ends[1] + SLACK) for r in found.collect())


def judge(ratios: DataFrame, limits: list[tuple[int, float, float]]) -> DataFrame:
    """Add ``base_failed``, ``bad_chunks`` (share beyond the limits) and ``kept``.

    A length without limits takes those of the nearest class that has some.
    """

    def beyond(ratio: Column, size: Column) -> Column:
        out = ~ratio.between(*ANY_LENGTH)
        for i, (least, low, high) in enumerate(limits):
            inside = ratio.between(low, high)
            out = ~inside if i == 0 else F.when(size >= least, ~inside).otherwise(out)
        return out

    chunk_class = F.lit(CHUNK_BYTES.bit_length()).cast("long")
    bad = F.size(F.filter("chunk_ratios", lambda r: beyond(r, chunk_class))) / F.greatest(F.size("chunk_ratios"), F.lit(1))
    good = ~beyond(F.col("ratio"), length_class(F.col("n_bytes"))) & (F.col("bad_chunks") <= BAD_CHUNKS)
    return (
        ratios.withColumn("base_failed", base_failed()).withColumn("bad_chunks", bad)
        .withColumn("kept", ~F.col("base_failed") & good).drop("chunk_ratios")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compression verdict on every document, with limits from the documents labelled as good."""
    folder = run_folder(spark, "compression-ratios")
    compression_ratios(read_table(spark, tables_dir, "documents", "doc_id", "text")).write.parquet(folder)
    ratios = spark.read.parquet(folder)
    good = read_table(spark, tables_dir, "labels", "doc_id", "quality").where("quality = 1").select("doc_id")
    return judge(ratios, ratio_limits(ratios.join(good, "doc_id", "left_semi")))
