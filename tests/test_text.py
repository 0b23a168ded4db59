import pytest

from quarry.plans import text as tx
from quarry.sources.tables import LINES_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows


def lines_of(spark, values):
    return spark.createDataFrame([("t.txt", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)


@pytest.fixture()
def odd_lines(spark):
    return lines_of(spark, ["b a", "a  b", "", "   ", " a\t", "x\U0001F600", "a b", "a b"])


def test_word_count_counts_empty_token(odd_lines):
    got = {r["word"]: r["count"] for r in tx.word_count(odd_lines).collect()}
    assert got == {"a": 4, "b": 4, "": 3, "a\t": 1, "x\U0001F600": 1}


def test_line_stats(odd_lines, spark):
    r = tx.line_stats(odd_lines).first()
    assert r["lines"] == 8
    assert r["total_chars"] == 3 + 4 + 0 + 3 + 3 + 3 + 3 + 3
    assert (r["max_tokens"], r["min_tokens"]) == (3, 0)
    empty = tx.line_stats(lines_of(spark, [])).first()
    assert tuple(empty) == (0, None, None, None)


def test_orderings(odd_lines):
    by_word = [r["word"] for r in tx.word_count_by_word(odd_lines).collect()]
    assert by_word == sorted(by_word)
    by_freq = [(r["count"], r["word"]) for r in tx.word_count_by_frequency(odd_lines).collect()]
    assert by_freq == sorted(by_freq, key=lambda p: (-p[0], p[1]))
    top = [tuple(r) for r in tx.top_words(odd_lines, 2).collect()]
    assert top == [(1, "a", 4), (2, "b", 4)]


def test_matching_lines(odd_lines):
    assert tx.matching_line_count(odd_lines, "a").first()["lines"] == 5
    assert tx.matching_line_count(odd_lines, "").first()["lines"] == 8
    assert tx.lines_containing(odd_lines, "b a").count() == 1


def test_word_count_writes_pair_lines(spark, odd_lines, scratch):
    tx.write_word_counts(tx.word_count(odd_lines), scratch + "/wc")
    written = {r["value"] for r in spark.read.text(scratch + "/wc").collect()}
    assert "(a,4)" in written and "(,3)" in written


def test_approx_distinct_words_within_five_percent(spark, sf001):
    lines = spark.read.parquet(sf001 + "/text_lines.parquet")
    exact = tx.word_count(lines).count()
    est = tx.approx_distinct_words(lines).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


SQL_CASES = [
    ("word_count", tx.word_count_job, tx.WORD_COUNT_SQL, False),
    ("word_count_by_word", tx.word_count_by_word_job, tx.WORD_COUNT_BY_WORD_SQL, True),
    ("word_count_by_frequency", tx.word_count_by_frequency_job, tx.WORD_COUNT_BY_FREQUENCY_SQL, True),
    ("top_words", tx.top_words_job, tx.TOP_WORDS_SQL, True),
    ("line_stats", tx.line_stats_job, tx.LINE_STATS_SQL, False),
    ("line_frequencies", tx.line_frequencies_job, tx.LINE_FREQUENCIES_SQL, False),
    ("matching_line_count", tx.matching_line_count_job, tx.MATCHING_LINE_COUNT_SQL, False),
    ("lines_containing", tx.lines_containing_job, tx.LINES_CONTAINING_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_result_sql(spark, sf001, name, job, sql, ordered):
    assert spark_rows(job(spark, sf001), ordered) == duck_rows(duck(sf001), sql, ordered)


def test_top_words_is_a_top_k_plan(spark, sf001):
    plan = tx.top_words_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
