"""Posting sessions: a user's posts with no long pause between them, kept current while posts arrive.

One stream archives each post once. A second one reads the archive and keeps,
for each user and half hour, the first and last post and their number. Posts
of one half hour always belong to one session, so sessions are put together
from these rows, however late a post arrives: there is no time limit, and a
user who posts without end has at most one row per half hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import fresh_folder, table_path
from quarry.sources.tables import POSTS_SCHEMA
from quarry.streaming.posts import archive_posts, read_posts
from quarry.streaming.running import exists, keep_totals, read_totals, stream_table

# Longest pause within a session, in seconds.
PAUSE_SECONDS = 1800

SPELLS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("half_hour", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("posts", T.LongType()),
    ]
)


def spells(posts: DataFrame) -> DataFrame:
    """First post, last post and number of posts for each user and stretch of ``PAUSE_SECONDS``."""
    half_hour = F.floor(F.unix_seconds("created_at") / PAUSE_SECONDS).alias("half_hour")
    return posts.groupBy("user_id", half_hour).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("posts"))


def sessions(found: DataFrame) -> DataFrame:
    """The sessions that the ``spells`` make up: one goes on while the next post comes within ``PAUSE_SECONDS``."""
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = found.withColumn("starts", F.when(pause <= PAUSE_SECONDS * 1_000_000, 0).otherwise(1))
    return starts.withColumn("session", F.sum("starts").over(in_order)).groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("posts").alias("posts")).drop("session")


def stream_sessions(posts: DataFrame, work: str) -> None:
    """Take in the posts that have arrived; the same ``work`` folder resumes where an earlier run stopped."""
    archive_posts(posts, f"{work}/posts", f"{work}/archived")
    if exists(posts.sparkSession, f"{work}/posts"):
        keep_totals(spells(stream_table(posts.sparkSession, f"{work}/posts", POSTS_SCHEMA)), f"{work}/spells")


def current_sessions(spark: SparkSession, work: str) -> DataFrame:
    """The sessions of all posts taken in so far."""
    return sessions(read_totals(spark, f"{work}/spells", SPELLS_SCHEMA))


def posting_sessions_stream_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every user's posting sessions; give the same ``work`` folder again to add the posts that came since."""
    work = work or fresh_folder(spark, "posting_sessions")
    stream_sessions(read_posts(spark, table_path(folder, "posts")), work)
    return current_sessions(spark, work)


POSTING_SESSIONS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (post_id) user_id, created_at FROM posts),
marked AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) <= INTERVAL {PAUSE_SECONDS} SECOND THEN 0 ELSE 1 END AS starts
  FROM once),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM numbered GROUP BY user_id, session
"""
