"""Word and line statistics over text lines.

Tokens follow ``String.split(" ")`` (see ``jvm_tokens``): only U+0020
separates, trailing spaces are dropped, runs of spaces leave empty tokens and
the empty token counts as a word. Word counts are one explode and one hash
aggregate; the partial aggregate collapses a very frequent word to one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import jvm_tokens, utf16_length
from quarry.plans.sqltext import tokens_sql
from quarry.session import fresh_folder
from quarry.sources.sinks import pair_lines, write_text_lines
from quarry.sources.tables import read_table


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token occurrence, in a column ``word``."""
    return lines.select(F.explode(jvm_tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every distinct token, case-sensitive."""
    return words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_word(lines: DataFrame) -> DataFrame:
    """Word counts ordered by word, in code-point order."""
    return word_count(lines).orderBy("word")


def word_count_by_frequency(lines: DataFrame) -> DataFrame:
    """Word counts from the most frequent down, ties by word."""
    return word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).select("count", "word")


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with their rank (1 first), ties by word.

    The order-and-limit plans as a top-k that keeps ``k`` rows per task; the
    rank is then numbered over those ``k`` rows only.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def line_stats(lines: DataFrame, column: str = "value") -> DataFrame:
    """Line count, total UTF-16 length, and most and fewest tokens on a line, in one pass."""
    n_tokens: Column = F.size(jvm_tokens(column))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(utf16_length(column)).alias("total_chars"),
        F.max(n_tokens).alias("max_tokens"),
        F.min(n_tokens).alias("min_tokens"),
    )


def line_frequencies(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each distinct whole line."""
    return lines.groupBy(F.col(column).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def matching_line_count(lines: DataFrame, needle: str = "val", column: str = "value") -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring, each once."""
    return lines.agg(F.count(F.when(F.col(column).contains(needle), 1)).alias("lines"))


def lines_containing(lines: DataFrame, needle: str = "val") -> DataFrame:
    """The lines containing ``needle``, with their file and line number."""
    return lines.where(F.col("value").contains(needle)).select("file", "line_no", "value")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative standard deviation ``rsd``)."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def write_word_counts(counts: DataFrame, out: str) -> None:
    """Write word counts as ``(word,count)`` text lines to a new folder."""
    write_text_lines(counts, pair_lines(F.col("word"), F.col("count")), out)


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count words, write them as ``(word,count)`` lines to ``out``, and return the counts.

    The counts are computed once: they are stored as parquet in a fresh
    shared folder, the text lines are written from that copy, and the
    returned DataFrame reads it too, so neither the text nor the caller's
    use of the result repeats the scan and aggregate.
    """
    stored = fresh_folder(spark, "word_counts")
    word_count(_lines(spark, folder)).write.mode("errorifexists").parquet(stored)
    counts = spark.read.parquet(stored)
    write_word_counts(counts, out or fresh_folder(spark, "word_count"))
    return counts


def word_count_by_word_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_by_word(_lines(spark, folder))


def word_count_by_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_by_frequency(_lines(spark, folder))


def top_words_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_words(_lines(spark, folder), k)


def line_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_stats(_lines(spark, folder))


def line_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_frequencies(_lines(spark, folder))


def matching_line_count_job(spark: SparkSession, folder: str, needle: str = "val") -> DataFrame:
    return matching_line_count(_lines(spark, folder), needle)


def lines_containing_job(spark: SparkSession, folder: str, needle: str = "val") -> DataFrame:
    return lines_containing(_lines(spark, folder), needle)


def approx_distinct_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, folder))


# ---------------------------------------------------------------- result SQL

_TOKENS = tokens_sql("value")

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_BY_WORD_SQL = WORD_COUNT_SQL.strip() + " ORDER BY word"

WORD_COUNT_BY_FREQUENCY_SQL = f"""
SELECT count(*) AS count, word FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word ORDER BY count DESC, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
  GROUP BY word) ORDER BY count DESC, word LIMIT 10
"""

LINE_STATS_SQL = f"""
SELECT count(*) AS lines,
       CAST(sum(length(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))
            AS BIGINT) AS total_chars,
       CAST(max(len({_TOKENS})) AS INTEGER) AS max_tokens,
       CAST(min(len({_TOKENS})) AS INTEGER) AS min_tokens
FROM text_lines
"""

LINE_FREQUENCIES_SQL = """
SELECT value AS line, count(*) AS count FROM text_lines GROUP BY value
"""

MATCHING_LINE_COUNT_SQL = """
SELECT count(*) AS lines FROM text_lines WHERE contains(value, 'val')
"""

LINES_CONTAINING_SQL = """
SELECT file, line_no, value FROM text_lines WHERE contains(value, 'val')
"""
