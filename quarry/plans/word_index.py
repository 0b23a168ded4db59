"""A word index of text files: which files a word stands in, how often, and how much it says about them.

A word is a longest run of letters, combining marks and decimal digits,
lower-cased. A file's weight for a word grows with the word's uses there and
falls with the number of files that have the word at all (TF-IDF).

The index is a parquet table for looking up single words. Words are dealt into
``PARTS`` folders by hash, and each file of a folder is sorted by word and
keeps the smallest and largest word of every piece. A lookup opens one folder
and reads only the pieces that can hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_folder, stored
from quarry.sources.tables import read_table

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PARTS = 64


def word_weights(lines: DataFrame) -> DataFrame:
    """``word``, ``file``, ``occurrences``, ``first_line`` and ``weight`` for every word of every file.

    ``lines`` has ``file``, ``line_no`` and ``value``; repeated lines count each
    time, a null line has no words. The weight is ``occurrences * ln(F / n)``
    for F files in all, those without words included, of which n have the word.
    """
    words = lines.select("file", "line_no", F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("word"))
    counts = stored(words.groupBy(F.lower("word").alias("word"), "file").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line")), "word_files")
    files = lines.agg(F.count_distinct("file")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(spread, "word").select(
        "word", "file", "occurrences", "first_line", (F.col("occurrences") * F.log(F.lit(float(files)) / F.col("n"))).alias("weight"))


def part_of(word: str | Column) -> Column:
    """The folder of the index that a word is in."""
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_word_index(weights: DataFrame, out: str) -> None:
    """Write ``word_weights`` as an index to the new folder ``out``.

    Rows are dealt out by ranges of folder, word and file, so a word that is in
    very many files is spread over several tasks.
    """
    dealt = weights.withColumn("part", part_of("word")).repartitionByRange("part", "word", "file")
    dealt.sortWithinPartitions("part", "word", "file").write.partitionBy("part").parquet(out)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an index."""
    return spark.read.parquet(path).drop("part")


def look_up(spark: SparkSession, path: str, word: str, k: int | None = None) -> DataFrame:
    """The files that have ``word`` (in any case), those that are most about it first; with ``k``, only so many."""
    part = spark.range(1).select(part_of(F.lower(F.lit(word))).alias("part"), F.lower(F.lit(word)).alias("word")).first()
    found = spark.read.parquet(path).where((F.col("part") == part["part"]) & (F.col("word") == part["word"])).drop("part")
    found = found.orderBy(F.col("weight").desc(), "file")
    return found.limit(k) if k else found


def text_word_index_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Index the words of the text files in the folder ``out``, and return the whole index."""
    out = out or fresh_folder(spark, "word_index")
    write_word_index(word_weights(read_table(spark, folder, "text_lines")), out)
    return read_word_index(spark, out)


TEXT_WORD_INDEX_SQL = r"""
WITH words AS (
  SELECT file, line_no, lower(unnest(regexp_extract_all(value, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM text_lines),
counts AS (SELECT word, file, count(*) AS occurrences, min(line_no) AS first_line FROM words GROUP BY word, file)
SELECT word, file, occurrences, first_line,
       occurrences * ln((SELECT count(DISTINCT file) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
