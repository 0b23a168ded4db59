"""Chat training text from every speaker's point of view.

A dialogue of several speakers is written out once for each of them. That
speaker's turns become the assistant's, everybody else is a user with a name,
and system turns stay what they are. The mask says which characters the model
is trained to write: the assistant's text and the marker that ends it.

Long dialogues are written in parts of ``TURNS`` turn numbers, in order, so
one row never holds more than that: joined, the parts are the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import table_path

TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, NOBODY = "system", "unknown"


def _plain(text: str | Column) -> Column:
    """Text that cannot be taken for a marker: ``<|`` gets a space inside; null is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _message(turn: Column) -> Column:
    """The two halves of a turn as written, and whether the second bears loss."""
    own = turn["speaker"] == F.col("perspective")
    role = F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), turn["speaker"]))
    return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), own.alias("own"))


def _mask(messages: str) -> Column:
    """Spans (start, end) of the characters that bear loss, in code points."""
    start = lambda acc, m: acc["at"] + F.length(m["head"])
    end = lambda acc, m: start(acc, m) + F.length(m["body"])
    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        messages, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, m: F.struct((end(acc, m) + 1).alias("at"), F.when(m["own"], F.concat(acc["spans"], F.array(
            F.struct(start(acc, m).alias("start"), end(acc, m).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"],
    )


def speaker_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """``conv_id``, ``perspective``, ``part``, ``text`` and ``mask`` for each speaker of each dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the speaker's name. Turns
    are ordered by number, then name and text. A turn that is there twice is
    written once. Turns without a number form the last part, ``part`` null. A
    turn without a speaker is said by "unknown", who gets no perspective, and
    neither does the system; a dialogue with nobody else has no rows. A null
    text is empty.
    """
    said = turns.select(
        "conv_id", F.floor(F.col("turn") / TURNS).alias("part"),
        F.struct("turn", _plain(F.coalesce(speaker, F.lit(NOBODY))).alias("speaker"), _plain("text").alias("text")).alias("said"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    speakers = said.select(F.col("conv_id").alias("of"), F.col("said.speaker").alias("perspective")).where(
        ~F.col("perspective").isin(SYSTEM, NOBODY)).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("messages", F.transform("turns", _message))
    written = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
    return views.select("conv_id", "perspective", "part", written.alias("text"), _mask("messages").alias("mask"))


def speaker_perspectives_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation written out once per speaker, with the spans that the model learns to write."""
    return speaker_perspectives(spark.read.parquet(table_path(tables, "conversations")))
