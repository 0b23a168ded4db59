"""Streams of posts: an archive without repeats, and trending hashtags.

Hashtags are counted per (pane, tag) in the stream's state. Window counts,
rankings and totals are batch queries over those pane counts, so a post counts
in its windows however late it arrives. A window's ranking is delivered once,
and again only if late posts changed it.

``tag_window_counts_watermarked`` and ``trending_tags_live`` leave out posts
that reached the feed later than an allowed lateness. That depends on the
post's own two times, so the result is the same however the files arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.windows import window_bounds
from quarry.plans import trends
from quarry.session import fresh_folder, stored, table_path
from quarry.sources.tables import POSTS_SCHEMA
from quarry.streaming.deliveries import deliver
from quarry.streaming.running import exists, keep_totals, read_totals, run, stream_table

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

PANES_SCHEMA = T.StructType(
    [
        T.StructField("pane", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def read_posts(spark: SparkSession, path: str, keywords: Sequence[str] = (),
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of posts landing at ``path``; with ``keywords``, only posts holding one as a word.

    Keywords match whole space-separated words, ignoring case; no keywords
    keeps every post.
    """
    posts = stream_table(spark, path, POSTS_SCHEMA, max_files_per_trigger)
    if not keywords:
        return posts
    return posts.where(trends.keyword_match(F.col("text"), keywords))


# ---------------------------------------------------------------- archive


def archive_posts(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append arriving posts to the parquet table ``out``, each ``post_id`` once.

    The stream remembers every ``post_id`` it has written, without a time
    limit, so a copy is recognised however much later it arrives, also after a
    restart. That takes some tens of bytes of state per post.
    """
    return run(posts.dropDuplicates(["post_id"]).writeStream.format("parquet").option("path", out), checkpoint, trigger)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The posts archived so far."""
    if not exists(spark, out):
        return spark.createDataFrame([], POSTS_SCHEMA)
    return spark.read.schema(POSTS_SCHEMA).parquet(out)


def posts_archive_stream_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The posts without the feed's repeats; give the same ``work`` folder again to append what has arrived since."""
    work = work or fresh_folder(spark, "posts_archive")
    archive_posts(read_posts(spark, table_path(folder, "posts")), f"{work}/posts", f"{work}/checkpoint")
    return read_archive(spark, f"{work}/posts")


# ---------------------------------------------------------------- hashtags per window


def stream_tag_panes(posts: DataFrame, checkpoint: str, time_column: str = "created_at", trigger: dict | None = None):
    """Run the stream that counts hashtags per pane of ``SLIDE_SECONDS``."""
    return keep_totals(trends.tag_panes(posts, time_column), checkpoint, trigger)


def pane_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The (pane, tag, count) rows so far."""
    return read_totals(spark, checkpoint, PANES_SCHEMA)


def _panes_from_table(spark: SparkSession, folder: str, work: str, time_column: str = "created_at",
                      keywords: Sequence[str] = ()) -> DataFrame:
    stream_tag_panes(read_posts(spark, table_path(folder, "posts"), keywords), f"{work}/checkpoint", time_column)
    return pane_counts(spark, f"{work}/checkpoint")


def trending_tags_job(spark: SparkSession, folder: str, length: int = 60, time_column: str = "created_at",
                      keywords: Sequence[str] = (), work: str | None = None) -> DataFrame:
    """Top ten tags per sliding window from the posts stream, each window's ranking delivered once.

    The same ``work`` folder resumes: posts counted before are not read again.
    Only the rankings of new windows, and of those that late posts changed,
    are written to ``<work>/rankings``. The result has every window's latest.
    """
    work = work or fresh_folder(spark, f"trending_{length}s")
    panes = _panes_from_table(spark, folder, work, time_column, keywords)
    ranking = trends.trending(trends.window_tag_counts(panes, length), length)
    return deliver(ranking, f"{work}/rankings", ["window_start", "window_end"], "rank")


def trending_tags_60s_job(spark: SparkSession, folder: str, keywords: Sequence[str] = (), work: str | None = None) -> DataFrame:
    return trending_tags_job(spark, folder, 60, keywords=keywords, work=work)


def trending_tags_10s_job(spark: SparkSession, folder: str, keywords: Sequence[str] = (), work: str | None = None) -> DataFrame:
    return trending_tags_job(spark, folder, 10, keywords=keywords, work=work)


def trending_tags_by_arrival_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return trending_tags_job(spark, folder, 60, time_column="received_at", work=work)


def trending_tags_keywords_job(spark: SparkSession, folder: str, keywords: Sequence[str] = ("#Huta", "BA", "zi"),
                               work: str | None = None) -> DataFrame:
    """Top ten tags per 60 s window among the posts that hold one of the keywords."""
    return trending_tags_job(spark, folder, 60, keywords=keywords, work=work)


def tag_window_totals_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Distinct tags and occurrences per 60 s and 10 s window, from one pane stream.

    The pane counts are stored: so the stream's state is read once, and both
    lengths share one shuffle, which Spark only allows if it starts from files.
    """
    panes = stored(_panes_from_table(spark, folder, work or fresh_folder(spark, "tag_window_totals")), "tag_panes")
    return trends.window_totals(trends.window_tag_counts(panes, 60), 60).unionByName(
        trends.window_totals(trends.window_tag_counts(panes, 10, longest=60), 10)
    )


def tag_counts_running_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Occurrences per tag over the whole stream; the same ``work`` folder resumes from saved progress."""
    return trends.tag_totals(_panes_from_table(spark, folder, work or fresh_folder(spark, "tag_counts_running")))


# ---------------------------------------------------------------- posts that are on time


def on_time(posts: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """The posts that reached the feed at most ``lateness`` after they were written; one without either time is late."""
    return posts.where(F.col("received_at") <= F.col("created_at") + F.expr(f"interval '{lateness}'"))


def watermarked_window_counts(posts: DataFrame, lateness: str = "1 minute", length: str = "60 seconds",
                              slide: str = "2 seconds", time_column: str = "created_at") -> DataFrame:
    """Counts per window and tag of the posts that were on time, each final once the newest post is ``lateness`` ahead.

    Tags are counted per pane of one ``slide`` first. Only the counts of closed
    panes are put into the windows that they belong to, not every tag.
    """
    tags = on_time(posts, lateness).withWatermark(time_column, lateness).select(
        time_column, F.explode(trends.hashtags_in(F.col("text"))).alias("tag")
    )
    panes = tags.groupBy(F.window(time_column, slide).alias("pane"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return (
        panes.groupBy(F.window(F.window_time("pane"), length, slide), "tag")
        .agg(F.sum("n").alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tag", "count")
    )


def live_trending(posts: DataFrame, out: str, checkpoint: str, length: int = 60, lateness: str = "1 minute",
                  k: int = 10, time_column: str = "created_at", trigger: dict | None = None):
    """Rank each window's top ``k`` tags once, in the micro-batch where the watermark closes it.

    The watermarked window count runs in append mode, so a window reaches the
    batch function once, whole and final. The batch's rankings go to a folder
    named for the batch; a batch that is repeated after a stop replaces its
    own. Posts later than ``lateness`` are dropped, and windows still open when
    the stream stops have no ranking yet. For a live feed, give
    ``trigger={"processingTime": "2 seconds"}``.
    """
    counts = watermarked_window_counts(posts, lateness, f"{length} seconds",
                                       f"{trends.SLIDE_SECONDS} seconds", time_column)

    def rank(batch: DataFrame, batch_id: int) -> None:
        closed = batch.select(F.unix_seconds("window_start").alias("window_start"), "tag", "count")
        trends.trending(closed, length, k).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run(counts.writeStream.foreachBatch(rank), checkpoint, trigger)


def live_rankings(spark: SparkSession, out: str) -> DataFrame:
    """Every ranking written so far by ``live_trending``."""
    if not exists(spark, out):
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.schema(RANKING_SCHEMA).parquet(out).select(*RANKING_SCHEMA.fieldNames())


def trending_tags_live_job(spark: SparkSession, folder: str, lateness: str = "1 minute",
                           work: str | None = None) -> DataFrame:
    """Top ten tags per 60 s window, each ranked once when the watermark closes its window.

    Give the same ``work`` folder again to resume: windows ranked before are not ranked again.
    """
    work = work or fresh_folder(spark, "trending_tags_live")
    live_trending(read_posts(spark, table_path(folder, "posts")), f"{work}/rankings", f"{work}/checkpoint", 60, lateness)
    return live_rankings(spark, f"{work}/rankings")


def tag_window_counts_watermarked_job(spark: SparkSession, folder: str, lateness: str = "1 minute",
                                      work: str | None = None) -> DataFrame:
    """Counts per 60 s window and tag, without the posts that came later than ``lateness``.

    Every window is there, the last ones included. Give the same ``work``
    folder again to resume from saved progress.
    """
    work = work or fresh_folder(spark, "tag_window_counts_watermarked")
    stream_tag_panes(on_time(read_posts(spark, table_path(folder, "posts")), lateness), f"{work}/checkpoint")
    counts = trends.window_tag_counts(pane_counts(spark, f"{work}/checkpoint"), 60)
    return counts.select(*window_bounds(F.col("window_start"), 60), "tag", "count")
