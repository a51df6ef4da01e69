"""Dialogues as training texts, once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.tables import read_table

#: Turn numbers that one row of the result covers; bounds its size for endless dialogues.
PART_TURNS = 256


def _rendered(turn: Column, speaker: Column) -> Column:
    """Marker and text of one turn as runs of characters with whether they are learned."""
    own = turn["role"].eqNullSafe(speaker)
    # A name that is changed, or taken by speakers without one, gets digits that tell it from others.
    plain = F.regexp_replace(turn["role"], r"[\s<>|~]+", "_")
    told = F.when((plain == turn["role"]) & (plain != "unknown"), plain).otherwise(F.concat(plain, F.lit("~"), F.lower(F.hex(F.crc32(turn["role"].cast("binary"))))))
    name = F.coalesce(told, F.lit("unknown"))
    head = F.when(own, F.lit("<|im_start|>assistant\n")).otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
    # A marker inside of a text would read as the end of the turn.
    said = F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("<| im_")), F.lit("<|im_end|>\n"))
    return F.array(
        F.struct(head.alias("text"), F.lit(False).alias("learn")),
        F.struct(said.alias("text"), own.alias("learn")),
    )


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Render each dialogue once for each participant, who becomes the assistant.

    The others become users under their names. Returns ``conv_id``, ``speaker``,
    ``part``, ``n_turns``, ``text`` and ``mask``: runs of ``n_chars`` characters
    of the text, in order, with whether they are learned, which is true for what
    the assistant says and its end marker. Long dialogues are cut into parts at
    multiples of ``PART_TURNS`` turn numbers; joined in order they give the whole.

    Turns are ordered by number, those without a number last, equal numbers by
    role and text. Repeated rows are turns said twice. A null role is a
    participant of its own, named ``unknown``; a null text is empty.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.floor(F.col(turn) / PART_TURNS).alias("part"),
        F.struct(F.col(turn).isNull().alias("unnumbered"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("said"),
    )
    speakers = said.select(F.col("conv_id").alias("of"), F.col("said.role").alias("speaker")).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    runs = F.flatten(F.transform("said", lambda t: _rendered(t, F.col("speaker"))))
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .select("conv_id", "speaker", "part", F.size("said").alias("n_turns"), runs.alias("runs"))
        .select(
            "conv_id", "speaker", "part", "n_turns", F.array_join("runs.text", "").alias("text"),
            F.transform("runs", lambda r: F.struct(F.length(r["text"]).alias("n_chars"), r["learn"].alias("learn"))).alias("mask"),
        )
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
