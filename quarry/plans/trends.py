"""Hashtags in posts: occurrences, keyword filter, sliding-window trends and totals.

A hashtag is a token of the post text, split at every single space (U+0020),
that starts with ``#``; it is kept verbatim (case, punctuation, a bare ``#``).
Windows of L seconds slide by S seconds on an event-time column, with starts
at multiples of S since the epoch.

The window jobs count per (pane, tag) first and shuffle these counts before
they expand them into windows (see ``quarry.operators.windows``), then keep the
top ten per window with a window-group limit. The same pane counts serve the batch jobs here and
the streaming jobs in ``quarry.streaming.posts``, which produce them per
micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.operators.windows import expand_panes, pane_start, window_bounds
from quarry.session import stored
from quarry.sources.tables import read_table

SLIDE_SECONDS = 2
# Window lengths in a stretch of time, whose windows are counted together. It shares the panes of one window length with the next stretch.
STRETCH_WINDOWS = 10


def tokens_of(text: Column) -> Column:
    return F.split(text, " ", -1)


def hashtags_in(text: Column) -> Column:
    """The hashtag tokens of a text, in order, repeats kept."""
    return F.filter(tokens_of(text), lambda t: t.startswith("#"))


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: post_id, created_at, tag."""
    return posts.select("post_id", "created_at", F.explode(hashtags_in(F.col("text"))).alias("tag"))


def keyword_match(text: Column, keywords: Sequence[str]) -> Column:
    """True when some space token equals some keyword, ignoring letter case."""
    if not keywords:
        return F.lit(True)
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.exists(tokens_of(text), lambda t: F.array_contains(wanted, F.lower(t)))


def keyword_posts(posts: DataFrame, keywords: Sequence[str] = ()) -> DataFrame:
    """Posts containing any keyword as a whole word, ignoring case; all posts when none."""
    return posts.where(keyword_match(F.col("text"), keywords)).select("post_id", "created_at", "text")


def tag_panes(posts: DataFrame, time_column: str = "created_at", slide: int = SLIDE_SECONDS,
              keywords: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences counted per (pane, tag); ``pane`` is the pane start in epoch seconds."""
    tags = posts.where(keyword_match(F.col("text"), keywords)).select(
        pane_start(F.col(time_column), slide).alias("pane"), F.explode(hashtags_in(F.col("text"))).alias("tag")
    )
    return tags.groupBy("pane", "tag").agg(F.count(F.lit(1)).alias("count"))


def window_tag_counts(panes: DataFrame, length: int, slide: int = SLIDE_SECONDS, longest: int | None = None) -> DataFrame:
    """Occurrences per (window, tag) from pane counts; ``window_start`` in epoch seconds.

    ``panes`` may hold several rows for one (pane, tag), such as the partials
    of several stream batches: their counts add up.

    The pane counts are shuffled, not their copies for every window. They are
    dealt out in order of time and tag, so that few tasks share a window, and
    in stretches of time, so that no tag stays in one task for good. A tag's
    count is then followed from window to window: it changes only where a pane
    enters or leaves.

    Counts of several window lengths over the same files can share the shuffle
    if each is told the ``longest`` of them.
    """
    longest = longest or length
    reach, stretch = length - slide, STRETCH_WINDOWS * longest
    pane, count, since = F.col("pane"), F.col("count"), F.col("since")
    stretches = F.sequence(F.floor((pane - (longest - slide)) / stretch), F.floor(pane / stretch))
    # With a fixed number of parts, adaptive execution does not join them: they are small only until the windows are made.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = panes.select(F.explode(stretches).alias("stretch"), "tag", "pane", "count").repartitionByRange(parts, "stretch", "tag")

    enters = F.struct((pane - reach).alias("since"), count.alias("change"))
    leaves = F.struct((pane + slide).alias("since"), (-count).alias("change"))
    in_time = Window.partitionBy("stretch", "tag").orderBy("since")
    runs = dealt.select("stretch", "tag", F.inline(F.array(enters, leaves))).select(
        "stretch", "tag", "since", F.lead("since").over(in_time).alias("until"), F.sum("change").over(in_time).alias("count"))

    # A run ends when the panes of its first window have left, if not before, so all its windows contain the last pane of the first one.
    runs = runs.where((count > 0) & (since < F.col("until"))).withColumn("pane", since + reach)
    start = F.col("window_start")
    windows = expand_panes(runs, length, slide).where((start < F.col("until")) & (F.floor(start / stretch) == F.col("stretch")))
    return windows.select("window_start", "tag", count.cast("bigint").alias("count"))


def trending(window_counts: DataFrame, length: int, k: int = 10) -> DataFrame:
    """Top ``k`` tags per window by count, ties by tag in code-point order."""
    ranked = top_k_per_group(
        window_counts, ["window_start"], [F.col("count").desc(), F.col("tag").asc()], k
    )
    return ranked.select(
        *window_bounds(F.col("window_start"), length), F.col("rank").cast("int"), "tag", "count"
    )


def window_totals(window_counts: DataFrame, length: int) -> DataFrame:
    """Distinct tags and occurrences per window, before any top-k cut."""
    return (
        window_counts.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_tags"), F.sum("count").cast("bigint").alias("occurrences"))
        .select(F.lit(length).alias("window_seconds"), *window_bounds(F.col("window_start"), length),
                "distinct_tags", "occurrences")
    )


def tag_totals(panes: DataFrame) -> DataFrame:
    """Occurrences per tag over everything counted."""
    return panes.groupBy("tag").agg(F.sum("count").cast("bigint").alias("count"))


def approx_distinct_tags_per_window(posts: DataFrame, length: int = 60, slide: int = SLIDE_SECONDS,
                                    lg_k: int = 14) -> DataFrame:
    """Estimated distinct tags per sliding window, from mergeable HyperLogLog sketches.

    One sketch per pane is built from the occurrences, then the sketches of
    the panes in each window are unioned, so no window ever gathers its tags.
    Small counts are exact: the sketch keeps a list below its switch point.
    """
    tags = posts.select(
        pane_start(F.col("created_at"), slide).alias("pane"), F.explode(hashtags_in(F.col("text"))).alias("tag")
    )
    sketches = tags.groupBy("pane").agg(F.hll_sketch_agg("tag", lg_k).alias("sketch"))
    return (
        expand_panes(sketches, length, slide)
        .groupBy("window_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("distinct_tags"))
        .select(*window_bounds(F.col("window_start"), length), "distinct_tags")
    )


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """For every hashtag the ``k`` others that most clearly go with it, with the ``posts`` that have both and a ``score``.

    Rows with the same ``post_id`` are one post, and a tag counts once in it.
    The score is the log-likelihood ratio of the table of posts with and
    without either tag: it is high for pairs that are together more often than
    chance explains, however common the tags are. Only tags that meet more
    often than by chance are related.
    """
    once = posts.select("post_id", F.array_distinct(hashtags_in(F.col("text"))).alias("tags")).dropDuplicates(["post_id"])
    once = stored(once, "post_tags")
    total = float(once.count())
    uses = once.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = once.where(F.size("tags") > 1).select(F.explode("tags").alias("tag"), "tags").select("tag", F.explode("tags").alias("related_tag"))
    pairs = pairs.where("tag != related_tag").groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("posts"))
    counted = pairs.join(uses.withColumnRenamed("n", "a"), "tag").join(uses.select(F.col("tag").alias("related_tag"), F.col("n").alias("b")), "related_tag")
    both, a, b, every = F.col("posts"), F.col("a"), F.col("b"), F.lit(total)

    def part(n: Column, row: Column, column: Column) -> Column:
        return F.when(n > 0, n * F.log(n * every / (row * column))).otherwise(0.0)

    score = 2 * (part(both, a, b) + part(a - both, a, every - b) + part(b - both, every - a, b)
                 + part(every - a - b + both, every - a, every - b))
    scored = counted.where(both * every > a * b).select("tag", "related_tag", "posts", score.alias("score"))
    ranked = top_k_per_group(scored, ["tag"], [F.col("score").desc(), F.col("related_tag").asc()], k)
    return ranked.select("tag", "rank", "related_tag", "posts", "score")


# ---------------------------------------------------------------- jobs


def related_hashtags_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return related_hashtags(read_table(spark, folder, "posts"), k)


def hashtag_occurrences_job(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_occurrences(read_table(spark, folder, "posts"))


def keyword_posts_job(spark: SparkSession, folder: str, keywords: Sequence[str] = ()) -> DataFrame:
    return keyword_posts(read_table(spark, folder, "posts"), keywords)


def approx_distinct_tags_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_tags_per_window(read_table(spark, folder, "posts"))


# ---------------------------------------------------------------- result SQL

HASHTAG_OCCURRENCES_SQL = """
SELECT post_id, created_at, tag FROM (
  SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tag FROM posts)
WHERE starts_with(tag, '#')
"""

KEYWORD_POSTS_SQL = """
SELECT post_id, created_at, text FROM posts
"""


# Posts that reached the feed within a minute.
ON_TIME_POSTS = "(SELECT * FROM posts WHERE received_at <= created_at + INTERVAL 1 MINUTE)"


def _window_counts_sql(length: int, time_column: str = "created_at", posts: str = "posts") -> str:
    return f"""
  SELECT w AS ws, tag, count(*) AS count FROM (
    SELECT unnest(generate_series(
             (floor(epoch_us({time_column}) / 2000000) * 2)::BIGINT - {length - 2},
             (floor(epoch_us({time_column}) / 2000000) * 2)::BIGINT, 2)) AS w, tag
    FROM (SELECT {time_column}, unnest(string_split(text, ' ')) AS tag FROM {posts})
    WHERE starts_with(tag, '#'))
  GROUP BY w, tag"""


def _trending_sql(length: int, time_column: str = "created_at", posts: str = "posts") -> str:
    return f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {length}) AS window_end,
       CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT ws, tag, count, row_number() OVER (PARTITION BY ws ORDER BY count DESC, tag) AS rank
  FROM ({_window_counts_sql(length, time_column, posts)}))
WHERE rank <= 10
"""


# Every post once; rows with the same post_id are copies.
POSTS_ARCHIVE_SQL = "SELECT DISTINCT ON (post_id) * FROM posts"

TRENDING_TAGS_60S_SQL = _trending_sql(60)
TRENDING_TAGS_10S_SQL = _trending_sql(10)
TRENDING_TAGS_BY_ARRIVAL_SQL = _trending_sql(60, "received_at")

# Rankings of the windows that a watermark one minute behind the newest post has closed.
TRENDING_TAGS_LIVE_SQL = f"""
SELECT * FROM ({_trending_sql(60, posts=ON_TIME_POSTS)})
WHERE window_end <= (SELECT max(created_at) FROM {ON_TIME_POSTS}) - INTERVAL 1 MINUTE
"""

TAG_WINDOW_COUNTS_ON_TIME_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, tag, count
FROM ({_window_counts_sql(60, posts=ON_TIME_POSTS)})
"""

TAG_WINDOW_TOTALS_SQL = " UNION ALL ".join(
    f"""(SELECT CAST({n} AS INTEGER) AS window_seconds, to_timestamp(ws) AS window_start,
       to_timestamp(ws + {n}) AS window_end, count(*) AS distinct_tags,
       CAST(sum(count) AS BIGINT) AS occurrences
FROM ({_window_counts_sql(n)}) GROUP BY ws)"""
    for n in (60, 10)
)

TAG_COUNTS_RUNNING_SQL = """
SELECT tag, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS tag FROM posts)
WHERE starts_with(tag, '#') GROUP BY tag
"""

_PART = "CASE WHEN {n} > 0 THEN {n} * ln({n} * t / ({row} * {column})) ELSE 0 END"
RELATED_HASHTAGS_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (post_id) post_id, list_distinct(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tags FROM posts),
tags AS (SELECT post_id, unnest(tags) AS tag FROM once),
uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT x.tag, y.tag AS related_tag, count(*) AS k FROM tags x JOIN tags y USING (post_id) WHERE x.tag <> y.tag GROUP BY ALL),
counted AS (
  SELECT p.*, u.n AS a, v.n AS b, (SELECT count(*) FROM once)::DOUBLE AS t
  FROM pairs p JOIN uses u ON u.tag = p.tag JOIN uses v ON v.tag = p.related_tag),
scored AS (
  SELECT *, 2 * ({_PART.format(n="k", row="a", column="b")} + {_PART.format(n="(a - k)", row="a", column="(t - b)")}
    + {_PART.format(n="(b - k)", row="(t - a)", column="b")} + {_PART.format(n="(t - a - b + k)", row="(t - a)", column="(t - b)")}) AS score
  FROM counted WHERE k * t > a * b)
SELECT tag, CAST(rank AS INTEGER) AS rank, related_tag, k AS posts, score FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY score DESC, related_tag) AS rank FROM scored)
WHERE rank <= 10
"""
