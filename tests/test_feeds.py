"""Feeds over a landing folder: resumed runs and a feed left running while files land."""

import datetime as dt

from quarry import cli
from quarry.plans import text as tx
from quarry.sources.tables import LINES_SCHEMA, POSTS_SCHEMA
from quarry.streaming.feeds import FEEDS, follow

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_word_count_feed_resumes_in_its_work_folder(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    first = spark.createDataFrame([("a", 1, "x y x"), ("a", 2, "")], LINES_SCHEMA)
    second = spark.createDataFrame([("b", 1, "y  z")], LINES_SCHEMA)
    land(first, landing, "1")
    cli.main(["follow", "word_counts", "--source", landing + "/*", "--work", work, "--once"])
    land(second, landing, "2")
    cli.main(["follow", "word_counts", "--source", landing + "/*", "--work", work, "--once"])
    cli.main(["follow", "word_counts", "--source", landing + "/*", "--work", work, "--once"])
    got = {r["word"]: r["count"] for r in FEEDS["word_counts"].current(spark, work).collect()}
    want = {r["word"]: r["count"] for r in tx.word_count(first.unionByName(second)).collect()}
    assert got == want


def test_running_feed_picks_up_files_as_they_land(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"

    def posts(items):
        """Posts made up for the test: (post_id, seconds after T0, text)."""
        rows = [(p, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), 1, None, t) for p, s, t in items]
        return spark.createDataFrame(rows, POSTS_SCHEMA)

    land(posts([(1, 0, "#a #b")]), landing, "1")
    query = follow(spark, "tag_counts", landing + "/*", work, "1 second")
    try:
        query.processAllAvailable()
        land(posts([(2, 5, "#a")]), landing, "2")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["tag"]: r["count"] for r in FEEDS["tag_counts"].current(spark, work).collect()}
    assert got == {"#a": 2, "#b": 1}
