"""Streams over files that arrive in steps, stopped and restarted from their checkpoints."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import flights as fl
from quarry.plans import text as tx
from quarry.plans import trends as tr
from quarry.sources import lines as L
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_HEADER, FLIGHT_SCHEMA, LINES_SCHEMA, POSTS_SCHEMA
from quarry.streaming import deliveries, posts as ps, running, words, flights as fs

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def drop_file(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_word_count_stream_restarts_without_double_counting(spark, scratch):
    land, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    assert words.current_word_counts(spark, ckpt).count() == 0
    part1 = spark.createDataFrame([("a", 1, "x y x"), ("a", 2, "")], LINES_SCHEMA)
    part2 = spark.createDataFrame([("b", 1, "y  z"), ("b", 2, "x")], LINES_SCHEMA)
    drop_file(part1, land, "1")
    schema = LINES_SCHEMA
    words.stream_word_counts(spark.readStream.schema(schema).parquet(land + "/*"), ckpt)
    assert {r["word"]: r["count"] for r in words.current_word_counts(spark, ckpt).collect()} == {"x": 2, "y": 1, "": 1}
    drop_file(part2, land, "2")
    for _ in range(2):
        words.stream_word_counts(spark.readStream.schema(schema).parquet(land + "/*"), ckpt)
    expected = {r["word"]: r["count"] for r in tx.word_count(part1.unionByName(part2)).collect()}
    assert {r["word"]: r["count"] for r in words.current_word_counts(spark, ckpt).collect()} == expected


def test_delay_rate_stream_equals_batch(spark, scratch, sf001):
    land = f"{scratch}/in"
    flights = spark.read.parquet(sf001 + "/flights.parquet")
    a, b = flights.randomSplit([0.5, 0.5], seed=3)
    drop_file(a, land, "1")

    def stream():
        return spark.readStream.schema(FLIGHT_SCHEMA).parquet(land + "/*")

    fs.stream_departure_counts(stream(), f"{scratch}/c")
    drop_file(b, land, "2")
    fs.stream_departure_counts(stream(), f"{scratch}/c")
    got = {r[0]: r[1] for r in fs.current_delay_rates(spark, f"{scratch}/c").collect()}
    want = {r[0]: r[1] for r in fl.delay_rate_by_origin(flights).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_flight_lines_stream_load_exactly_once(spark, scratch):
    good = ",".join(str(i) for i in range(29))
    f1 = spark.createDataFrame([("m1", 1, FLIGHT_HEADER), ("m1", 2, good), ("m1", 3, "1,2")], LINES_SCHEMA)
    f2 = spark.createDataFrame([("m2", 1, FLIGHT_HEADER + "\r"), ("m2", 2, good + "\r")], LINES_SCHEMA)
    land, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    drop_file(f1, land, "1")
    fs.stream_flight_lines(spark.readStream.schema(LINES_SCHEMA).parquet(land + "/*"), out, ckpt)
    drop_file(f2, land, "2")
    fs.stream_flight_lines(spark.readStream.schema(LINES_SCHEMA).parquet(land + "/*"), out, ckpt)
    fs.stream_flight_lines(spark.readStream.schema(LINES_SCHEMA).parquet(land + "/*"), out, ckpt)
    rows = L.read_loaded(spark, out, FLIGHT_COLUMNS).collect()
    assert sorted((r["file"], r["line_no"]) for r in rows) == [("m1", 2), ("m2", 2)]
    assert [(r["file"], r["line_no"]) for r in L.read_quarantine(spark, out).collect()] == [("m1", 3)]


def posts_file(spark, items):
    """Posts made up for the test: (post_id, seconds after T0, text)."""
    rows = [(pid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), 1, None, t) for pid, s, t in items]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_trending_stream_counts_late_posts_and_restarts(spark, scratch):
    land, work = f"{scratch}/in", f"{scratch}/w"
    early = posts_file(spark, [(1, 100, "#a #b"), (2, 101, "#a")])
    late = posts_file(spark, [(3, 0, "#late"), (4, 102, "#b #b")])
    drop_file(early, land, "1")

    def stream():
        return spark.readStream.schema(POSTS_SCHEMA).parquet(land + "/*")

    ps.stream_tag_panes(stream(), f"{work}/ckpt")
    drop_file(late, land, "2")
    ps.stream_tag_panes(stream(), f"{work}/ckpt")
    panes = ps.pane_counts(spark, f"{work}/ckpt")
    both = early.unionByName(late)
    assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, tr.tag_panes(both).collect()))
    assert {r["tag"]: r["count"] for r in tr.tag_totals(panes).collect()} == {"#a": 2, "#b": 3, "#late": 1}


def test_watermark_drops_posts_later_than_allowed(spark, scratch):
    land, out = f"{scratch}/in", f"{scratch}/out"

    def run():
        stream = spark.readStream.schema(POSTS_SCHEMA).parquet(land + "/*")
        q = (
            ps.watermarked_window_counts(stream, "1 minute")
            .writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start(out)
        )
        q.awaitTermination()

    drop_file(posts_file(spark, [(1, 600, "#a"), (2, 601, "#a")]), land, "1")
    run()
    drop_file(posts_file(spark, [(3, 0, "#old"), (4, 900, "#a")]), land, "2")
    run()
    counts = spark.read.parquet(out)
    assert counts.where(F.col("tag") == "#old").count() == 0
    assert counts.where(F.col("tag") == "#a").count() > 0


def test_lateness_does_not_depend_on_how_posts_arrive(spark, scratch):
    # Posts made up for the test: one an hour late, one exactly a minute late, one without an arrival time.
    times = [(1, 0, 1, "#a"), (2, 3600, 3601, "#a"), (3, 2, 3602, "#late"), (4, 4, 64, "#edge"), (5, 5, None, "#none")]
    at = lambda s: None if s is None else T0 + dt.timedelta(seconds=s)
    posts = spark.createDataFrame([(i, at(c), at(r), 1, None, t) for i, c, r, t in times], POSTS_SCHEMA)
    posts.coalesce(1).write.parquet(f"{scratch}/one/posts.parquet")
    posts.repartition(5, "post_id").write.parquet(f"{scratch}/many/posts.parquet")
    one, many = (sorted(map(tuple, ps.tag_window_counts_watermarked_job(spark, f"{scratch}/{f}").collect())) for f in ("one", "many"))
    assert one == many and len(one) == 30 * 3 and {r[2] for r in one} == {"#a", "#edge"}


def test_each_window_is_delivered_once(spark, scratch):
    folder, work, keys = f"{scratch}/tables", f"{scratch}/work", ["window_start", "window_end"]
    first = posts_file(spark, [(1, 100, "#a #b"), (2, 101, "#a"), (3, 300, "#x")])
    first.coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    ps.trending_tags_10s_job(spark, folder, work=work)
    ps.trending_tags_10s_job(spark, folder, work=work)
    assert deliveries.delivered_since(spark, f"{work}/rankings", keys, 1).count() == 0
    # A late post changes some windows near the first ones, and a new one opens others; those at 300 s stay as they are.
    second = posts_file(spark, [(4, 104, "#b #b"), (5, 500, "#new")])
    second.coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    got = ps.trending_tags_10s_job(spark, folder, work=work)
    want = tr.trending(tr.window_tag_counts(tr.tag_panes(first.unionByName(second)), 10), 10)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    before = tr.trending(tr.window_tag_counts(tr.tag_panes(first), 10), 10)
    changed = want.join(want.exceptAll(before).select("window_start").distinct(), "window_start").select(*want.columns)
    new = deliveries.delivered_since(spark, f"{work}/rankings", keys, 1).select(*want.columns)
    assert sorted(map(tuple, new.collect())) == sorted(map(tuple, changed.collect())) and 0 < new.count() < want.count()


def test_archive_has_each_post_once_across_restarts(spark, scratch):
    folder, work = f"{scratch}/tables", f"{scratch}/work"
    first = posts_file(spark, [(1, 0, "one"), (1, 0, "one"), (2, 5, "same text"), (3, 9000, "#later")])
    second = posts_file(spark, [(3, 9000, "#later"), (1, 0, "one"), (4, 1, "same text"), (4, 1, "same text")])
    first.coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    assert ps.posts_archive_stream_job(spark, folder, work).count() == 3
    second.coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    for _ in range(2):
        got = ps.posts_archive_stream_job(spark, folder, work)
        assert sorted(map(tuple, got.collect())) == sorted(set(map(tuple, first.unionByName(second).collect())))


def test_archive_of_the_posts_table(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/posts.parquet")
    got = ps.posts_archive_stream_job(spark, sf0001)
    assert got.schema == posts.schema and got.count() == posts.select("post_id").distinct().count()
    assert got.exceptAll(posts.distinct()).count() == 0


def test_live_trending_ranks_each_closed_window_once(spark, scratch):
    land, out, ckpt = f"{scratch}/in", f"{scratch}/rank", f"{scratch}/ckpt"

    def run():
        ps.live_trending(spark.readStream.schema(POSTS_SCHEMA).parquet(land + "/*"), out, ckpt, 10, "1 minute")

    first = posts_file(spark, [(1, 600, "#a #b"), (2, 601, "#a"), (3, 603, "#c")])
    drop_file(first, land, "1")
    run()
    # The watermark is now 540 s after T0: windows ending at or before it are final, none has a post yet.
    assert ps.live_rankings(spark, out).count() == 0
    second = posts_file(spark, [(4, 0, "#old"), (5, 900, "#z")])
    drop_file(second, land, "2")
    run()
    run()
    got = ps.live_rankings(spark, out)
    assert got.where(F.col("tag") == "#old").count() == 0
    # Every window over the first posts closed once the watermark reached 840 s; each is ranked once.
    kept = first.unionByName(second.where(F.col("post_id") == 5))
    want = tr.trending(tr.window_tag_counts(tr.tag_panes(kept), 10), 10).where(
        F.col("window_end") <= F.lit(T0 + dt.timedelta(seconds=840))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.groupBy("window_start", "rank").count().where("count > 1").count() == 0


def test_trending_with_keywords_counts_only_matching_posts(spark, scratch):
    land = f"{scratch}/in"
    # Posts made up for the test.
    posts = posts_file(spark, [(1, 0, "Spark is #fast"), (2, 1, "nothing #slow"), (3, 2, "SPARK #fast #new")])
    drop_file(posts, land, "1")
    work = f"{scratch}/w"
    ps.stream_tag_panes(ps.read_posts(spark, land + "/*", ["spark"]), f"{work}/ckpt")
    totals = {r["tag"]: r["count"] for r in tr.tag_totals(ps.pane_counts(spark, f"{work}/ckpt")).collect()}
    assert totals == {"#fast": 2, "#new": 1}


def test_stream_job_resumes_in_its_work_folder(spark, scratch, sf0001):
    work = f"{scratch}/work"
    first = {r["word"]: r["count"] for r in words.word_count_stream_job(spark, sf0001, work).collect()}
    again = {r["word"]: r["count"] for r in words.word_count_stream_job(spark, sf0001, work).collect()}
    assert first == again and first == {r["word"]: r["count"] for r in tx.word_count_job(spark, sf0001).collect()}
