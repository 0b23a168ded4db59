import datetime as dt
from collections import Counter

import pytest

from quarry.plans import trends as tr
from quarry.sources.tables import POSTS_SCHEMA
from quarry.streaming import posts as ps
from tests.helpers import duck, duck_rows, spark_rows

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def posts_of(spark, items):
    """Posts made up for the test: (post_id, seconds after T0, text)."""
    rows = [(pid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1), 1, None, text)
            for pid, s, text in items]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_hashtags_are_space_tokens(spark):
    df = posts_of(spark, [(1, 0, "#A, x #a #a\n#b ## # a#c")])
    tags = [r["tag"] for r in tr.hashtag_occurrences(df).collect()]
    assert tags == ["#A,", "#a", "#a\n#b", "##", "#"]


def test_keywords_match_whole_words_ignoring_case(spark):
    df = posts_of(spark, [(1, 0, "Spark rocks"), (2, 0, "sparkle"), (3, 0, "x SPARK")])
    assert sorted(r["post_id"] for r in tr.keyword_posts(df, ["spark"]).collect()) == [1, 3]
    assert tr.keyword_posts(df, []).count() == 3


def test_windows_from_panes_match_direct_windows(spark):
    from pyspark.sql import functions as F

    items = [(i, (i * 7) % 50 + 0.5 * (i % 3), f"#t{i % 4} #t{i % 2}") for i in range(60)]
    df = posts_of(spark, items)
    got = tr.window_tag_counts(tr.tag_panes(df), 10).select(
        F.timestamp_seconds("window_start").alias("ws"), "tag", "count"
    )
    direct = (
        tr.hashtag_occurrences(df)
        .groupBy(F.window("created_at", "10 seconds", "2 seconds"), "tag")
        .count()
        .select(F.col("window.start").alias("ws"), "tag", "count")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))


@pytest.mark.parametrize("length", [2, 10, 60])
def test_window_counts_of_any_panes(spark, length):
    # Crowded and sparse tags over several stretches of time, from before 1970 on; some panes come in parts, one has no time.
    panes = [(p, tag, 1 + p % 3) for tag, step in (("#all", 2), ("#some", 14), ("#few", 62), ("#rare", 998)) for p in range(-700, 1300, step)]
    panes += [(0, "#all", 5), (0, "#all", 1), (4, "#parts", 1), (4, "#parts", 2), (None, "#never", 1)]
    want = Counter()
    for pane, tag, count in panes:
        for start in range(pane - length + 2, pane + 1, 2) if pane is not None else ():
            want[start, tag] += count
    got = tr.window_tag_counts(spark.createDataFrame(panes, ps.PANES_SCHEMA), length)
    assert got.columns == ["window_start", "tag", "count"]
    assert sorted(map(tuple, got.collect())) == sorted((*k, n) for k, n in want.items())
    beside_longer = tr.window_tag_counts(spark.createDataFrame(panes, ps.PANES_SCHEMA), length, longest=90)
    assert sorted(map(tuple, beside_longer.collect())) == sorted((*k, n) for k, n in want.items())
    assert tr.window_tag_counts(spark.createDataFrame([], ps.PANES_SCHEMA), length).count() == 0


def test_panes_are_shuffled_before_their_windows_are_made(spark):
    panes = spark.createDataFrame([(0, "#a", 1)], ps.PANES_SCHEMA)
    plan = tr.window_tag_counts(panes, 60)._jdf.queryExecution().executedPlan().toString()
    shuffle = plan.index("Exchange")
    assert plan.count("Exchange") == 1 and "window_start" in plan[:shuffle] and "window_start" not in plan[shuffle:]


def test_totals_of_both_lengths_share_a_shuffle(spark, sf001):
    totals = ps.tag_window_totals_job(spark, sf001)
    assert {r.window_seconds for r in totals.collect()} == {10, 60}
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "StateTable" not in plan


def test_trending_ranks_and_ties(spark):
    df = posts_of(spark, [(1, 0, "#b #a"), (2, 1, "#a #c"), (3, 1, "#b")])
    ranking = tr.trending(tr.window_tag_counts(tr.tag_panes(df), 10), 10)
    first = [(r["rank"], r["tag"], r["count"]) for r in ranking.where("window_start = '2026-05-01 12:00:00'").orderBy("rank").collect()]
    assert first == [(1, "#a", 2), (2, "#b", 2), (3, "#c", 1)]
    assert ranking.select("window_start").distinct().count() == 5


def test_approx_distinct_per_window_is_close(spark, sf001):
    from pyspark.sql import functions as F

    posts = spark.read.parquet(sf001 + "/posts.parquet")
    est = tr.approx_distinct_tags_per_window(posts)
    exact = tr.window_totals(tr.window_tag_counts(tr.tag_panes(posts), 60), 60)
    joined = est.select("window_start", F.col("distinct_tags").alias("e")).join(
        exact.select("window_start", F.col("distinct_tags").alias("x")), "window_start"
    )
    bad = joined.where(
        ((F.col("x") < 20) & (F.abs(F.col("e") - F.col("x")) > 1))
        | ((F.col("x") >= 20) & (F.abs(F.col("e") - F.col("x")) > 0.05 * F.col("x")))
    )
    assert est.count() == exact.count() and bad.count() == 0


SQL_CASES = [
    ("hashtag_occurrences", tr.hashtag_occurrences_job, tr.HASHTAG_OCCURRENCES_SQL),
    ("keyword_posts", tr.keyword_posts_job, tr.KEYWORD_POSTS_SQL),
    ("trending_tags_60s", ps.trending_tags_60s_job, tr.TRENDING_TAGS_60S_SQL),
    ("trending_tags_10s", ps.trending_tags_10s_job, tr.TRENDING_TAGS_10S_SQL),
    ("trending_tags_by_arrival", ps.trending_tags_by_arrival_job, tr.TRENDING_TAGS_BY_ARRIVAL_SQL),
    ("tag_window_totals", ps.tag_window_totals_job, tr.TAG_WINDOW_TOTALS_SQL),
    ("trending_tags_live", ps.trending_tags_live_job, tr.TRENDING_TAGS_LIVE_SQL),
    ("tag_window_counts_watermarked", ps.tag_window_counts_watermarked_job, tr.TAG_WINDOW_COUNTS_ON_TIME_SQL),
    ("tag_counts_running", ps.tag_counts_running_job, tr.TAG_COUNTS_RUNNING_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_result_sql(spark, sf001, name, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck(sf001), sql)


def test_top_k_uses_group_limit(spark, sf001):
    posts = spark.read.parquet(sf001 + "/posts.parquet")
    plan = tr.trending(tr.window_tag_counts(tr.tag_panes(posts), 60), 60)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
