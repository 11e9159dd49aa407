"""Dialogues retold from each participant's side, for training chat models.

A conversation of several speakers becomes one training dialogue per speaker:
that speaker is the assistant, everyone else is a named user, and system
messages keep their role.  Loss is to be taken on the assistant's own words
only, so each piece says which of its characters those are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE_TURNS = 64
HEAD, NAME, BODY, END = "<|im_start|>", " name=", "\n", "<|im_end|>\n"


def escape_marks(written: Column) -> Column:
    """A backslash more in every ``<|``, so that no message can open or end a turn; without it the text is as before."""
    return F.regexp_replace(written, r"<(\\*+)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, piece, text, learn): every conversation from every speaker's side.

    ``turns`` has conv_id, turn, role (who speaks) and text.  A dialogue comes in
    pieces of PIECE_TURNS turn numbers, so that a long one is never gathered in
    one task; its text is that of its pieces in order.  ``learn`` lists the
    spans of the piece's characters (from 0, ``last`` not included) to learn:
    the speaker's words and the mark that ends them.  ``escape_marks`` makes
    marks inside messages and names harmless; line breaks in names become spaces.

    Repeated rows count once.  Turns without a number come first, in order of
    role and text.  A null text is an empty message.  Rows without a
    conversation or a role are left out, and a conversation in which only the
    system speaks has no perspective.
    """
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter(
        F.col("conv_id").isNotNull() & F.col("role").isNotNull()).distinct()
    speakers = said.filter(F.col("role") != "system").select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    head = F.when(own, F.lit(HEAD + "assistant" + BODY)).when(
        F.col("role") == "system", F.lit(HEAD + "system" + BODY)).otherwise(
        F.concat(F.lit(HEAD + "user" + NAME), escape_marks(F.regexp_replace("role", r"\R", " ")), F.lit(BODY)))
    told = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", "turn", "role", escape_marks(F.col("text")).alias("text"), own.alias("own"), head.alias("head"),
        F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), F.lit(-1)).cast("long").alias("piece"))
    order = Window.partitionBy("conv_id", "speaker", "piece").orderBy("turn", "role", "text")
    written = F.concat("head", "text", F.lit(END))
    placed = told.select(
        "conv_id", "speaker", "piece", "own", written.alias("written"), F.row_number().over(order).alias("place"),
        (F.sum(F.length(written)).over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        F.length(F.concat("text", F.lit(END))).alias("size"))
    pieces = placed.groupBy("conv_id", "speaker", "piece").agg(
        F.array_sort(F.collect_list(F.struct("place", "written"))).alias("written"),
        F.sort_array(F.collect_list(F.when(F.col("own"), F.struct(
            (F.col("end") - F.col("size")).alias("first"), (F.col("end") - 1).alias("last"))))).alias("learn"))
    return pieces.select("conv_id", "speaker", "piece", F.array_join("written.written", "").alias("text"), "learn")


def all_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the side of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
