"""Long-running feeds: a stream over a landing folder, and its result so far.

Each feed keeps its progress and its running totals in one work folder, under
``<work>/checkpoint``, and what it writes under ``<work>/out``. Starting a feed again with the same
work folder resumes where it stopped, without losing or repeating input.
``FEEDS[name].current(spark, work)`` reads the result so far while the feed
runs or after it stopped.

Sources are folders where parquet files land: line files (``file``,
``line_no``, ``value``) for the word and flight-line feeds, flight rows for
the delay rates, and posts for the hashtag feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import trends
from quarry.sources import lines as L
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LINES_SCHEMA
from quarry.streaming import flights, posts, words
from quarry.streaming.running import stream_table

# start(spark, source, work, trigger, keywords) -> the running query; current(spark, work) -> result.
Start = Callable[..., StreamingQuery]
Current = Callable[[SparkSession, str], DataFrame]


@dataclass
class Feed:
    """How to start a feed, and how to read its result so far."""

    start: Start
    current: Current
    about: str


def _out(work: str) -> str:
    return f"{work.rstrip('/')}/out"


def _checkpoint(work: str) -> str:
    return f"{work.rstrip('/')}/checkpoint"


def _start_word_counts(spark, source, work, trigger, keywords):
    return words.stream_word_counts(stream_table(spark, source, LINES_SCHEMA), _checkpoint(work), trigger)


def _start_flight_lines(spark, source, work, trigger, keywords):
    return flights.stream_flight_lines(stream_table(spark, source, LINES_SCHEMA), _out(work), _checkpoint(work), trigger)


def _start_delay_rates(spark, source, work, trigger, keywords):
    return flights.stream_departure_counts(stream_table(spark, source, FLIGHT_SCHEMA), _checkpoint(work), trigger)


def _start_tag_panes(spark, source, work, trigger, keywords):
    return posts.stream_tag_panes(posts.read_posts(spark, source, keywords), _checkpoint(work), trigger=trigger)


def _start_live_trending(spark, source, work, trigger, keywords):
    return posts.live_trending(posts.read_posts(spark, source, keywords), _out(work), _checkpoint(work),
                               trigger=trigger)


def _start_archive(spark, source, work, trigger, keywords):
    return posts.archive_posts(posts.read_posts(spark, source, keywords), _out(work), _checkpoint(work), trigger)


def _trending_so_far(spark: SparkSession, work: str) -> DataFrame:
    return trends.trending(trends.window_tag_counts(posts.pane_counts(spark, _checkpoint(work)), 60), 60)


FEEDS: dict[str, Feed] = {
    "word_counts": Feed(
        _start_word_counts,
        lambda spark, work: words.current_word_counts(spark, _checkpoint(work)),
        "occurrences of every word of arriving text lines",
    ),
    "flight_lines": Feed(
        _start_flight_lines,
        lambda spark, work: L.read_loaded(spark, _out(work), FLIGHT_COLUMNS),
        "arriving flight extract lines loaded into the 29-column table, misfits quarantined",
    ),
    "delay_rates": Feed(
        _start_delay_rates,
        lambda spark, work: flights.current_delay_rates(spark, _checkpoint(work)),
        "per-origin late-departure percentage above 50 over arriving flight rows",
    ),
    "tag_counts": Feed(
        _start_tag_panes,
        lambda spark, work: trends.tag_totals(posts.pane_counts(spark, _checkpoint(work))),
        "running occurrences per hashtag of arriving posts",
    ),
    "trending_tags": Feed(
        _start_tag_panes,
        _trending_so_far,
        "top ten hashtags per 60 s window sliding by 2 s, over every post read so far",
    ),
    "posts_archive": Feed(
        _start_archive,
        lambda spark, work: posts.read_archive(spark, _out(work)),
        "arriving posts, each once although the feed repeats some",
    ),
    "live_trending": Feed(
        _start_live_trending,
        lambda spark, work: posts.live_rankings(spark, _out(work)),
        "top ten hashtags of each 60 s window, ranked once when a one-minute watermark closes it",
    ),
}


def follow(spark: SparkSession, name: str, source: str, work: str, every: str | None = "2 seconds",
           keywords: Sequence[str] = ()) -> StreamingQuery:
    """Start feed ``name`` over ``source``; with ``every``, keep running on that trigger.

    Without ``every`` the feed reads what has landed and stops.
    """
    trigger = {"processingTime": every} if every else None
    return FEEDS[name].start(spark, source, work, trigger, keywords)
