"""Posting sessions over posts that arrive in steps and out of order."""

import datetime as dt

from quarry.sources.tables import POSTS_SCHEMA
from quarry.streaming import posts, sessions as se
from tests.helpers import duck, duck_rows, spark_rows

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def post(i, minutes, user=1):
    at = T0 + dt.timedelta(minutes=minutes)
    return i, at, at, user, None, "made up for the test"


def test_sessions_equal_the_sql(spark, sf001):
    assert spark_rows(se.posting_sessions_stream_job(spark, sf001)) == duck_rows(duck(sf001), se.POSTING_SESSIONS_SQL)


def test_late_posts_join_sessions_after_a_restart(spark, scratch):
    def arrive(name, rows):
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        se.stream_sessions(posts.read_posts(spark, f"{scratch}/in/*"), f"{scratch}/work")
        return sorted(((r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.posts) for r in se.current_sessions(spark, f"{scratch}/work").collect() if r.user_id == 1)

    assert se.current_sessions(spark, f"{scratch}/work").count() == 0
    assert arrive("1", [post(1, 0), post(2, 30), post(3, 61), post(4, 100), post(1, 0), post(9, 45, user=2)]) == [(0, 30, 2), (61, 61, 1), (100, 100, 1)]
    assert arrive("2", [post(5, 45), post(2, 30)]) == [(0, 61, 4), (100, 100, 1)]
