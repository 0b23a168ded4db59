"""Word counts kept current while text lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.plans.text import word_count
from quarry.session import fresh_folder, table_path
from quarry.sources.tables import LINES_SCHEMA
from quarry.streaming.running import keep_totals, read_totals, stream_table

COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def stream_word_counts(lines: DataFrame, checkpoint: str, trigger: dict | None = None):
    return keep_totals(word_count(lines), checkpoint, trigger)


def current_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    return read_totals(spark, checkpoint, COUNTS_SCHEMA)


def word_count_stream_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Running word counts; give the same ``work`` folder again to resume from saved progress."""
    work = work or fresh_folder(spark, "word_count_stream")
    stream_word_counts(stream_table(spark, table_path(folder, "text_lines"), LINES_SCHEMA), f"{work}/checkpoint")
    return current_word_counts(spark, f"{work}/checkpoint")
