"""The word index against plain counting, and how much of it one lookup reads."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import word_index as wi
from quarry.sources.tables import LINES_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows


def test_index_equals_its_sql(spark, sf0001):
    assert spark_rows(wi.text_word_index_job(spark, sf0001)) == duck_rows(duck(sf0001), wi.TEXT_WORD_INDEX_SQL)


def test_words_of_odd_lines(spark):
    lines = [("a", 1, "Don't stop, STOP! é́t3 ½ x_y"), ("a", 1, "stop"), ("a", 5, None), ("b", 2, "  "), ("c", 9, "été stop 数据"), (None, 1, "x")]
    got = {(r.word, r.file): (r.occurrences, r.first_line, r.weight) for r in wi.word_weights(spark.createDataFrame(lines, LINES_SCHEMA)).collect()}
    assert got["stop", "a"] == (3, 1, pytest.approx(3 * math.log(3 / 2))) and got["stop", "c"][:2] == (1, 9)
    assert {w for w, f in got if f == "a"} == {"don", "t", "stop", "é́t3", "x", "y"} and ("数据", "c") in got


def read_bytes(df):
    """Files and bytes that a plan without a shuffle read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.get("numFiles").get().value(), metrics.get("filesSize").get().value()


def test_lookup_reads_a_small_part_of_the_files(spark, sf0001, scratch):
    index = wi.text_word_index_job(spark, sf0001, f"{scratch}/index")
    word, files = index.groupBy("word").count().orderBy(F.desc("count"), "word").first()
    found = wi.look_up(spark, f"{scratch}/index", word.upper())
    assert spark_rows(found) == spark_rows(index.where(F.col("word") == word)) and found.count() == files
    assert [r.weight for r in found.collect()] == sorted((r.weight for r in found.collect()), reverse=True)
    assert wi.look_up(spark, f"{scratch}/index", "no such word").count() == 0 and wi.look_up(spark, f"{scratch}/index", word, 2).count() == min(2, files)
    part = spark.range(1).select(wi.part_of(F.lit(word))).first()[0]
    one = spark.read.parquet(f"{scratch}/index").where((F.col("part") == part) & (F.col("word") == word))
    (some_files, some), (all_files, everything) = read_bytes(one), read_bytes(spark.read.parquet(f"{scratch}/index"))
    assert some_files < all_files / 20 and some < everything / 10
