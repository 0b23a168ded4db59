import os

from quarry import cli
from quarry.plans import text
from quarry.sources.files import read_body_lines, read_text_files


def _write(folder, name, lines, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(end.join(lines) + end)


def test_line_numbers_survive_many_splits(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    want = []
    for f in range(3):
        lines = [f"f{f} line {i} " + "x" * (i % 41) for i in range(1, 300 + 40 * f)]
        _write(scratch, f"part{f}.txt", lines, "\r\n" if f == 1 else "\n")
        want += [(f"part{f}.txt", i + 1, v) for i, v in enumerate(lines)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        df = read_text_files(spark, scratch)
        got = sorted((os.path.basename(r.file), r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(want)


def test_body_lines_drop_each_files_header(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    _write(scratch, "a.csv", ["h1,h2", "1,2", "3,4"])
    _write(scratch, "b.csv", ["h1,h2", "5,6"])
    got = sorted(r.value for r in read_body_lines(spark, scratch).collect())
    assert got == ["1,2", "3,4", "5,6"]


def test_body_lines_of_files_read_in_many_splits(spark, scratch):
    want = []
    for f in range(2):
        lines = [f'f{f},"line {i}, ' + "z" * (i % 29) + " " for i in range(300)]
        _write(scratch, f"part{f}.csv", ["a header", *lines], "\r\n" if f else "\n")
        want += lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        body = read_body_lines(spark, scratch)
        assert body.rdd.getNumPartitions() > 10 and sorted(r.value for r in body.collect()) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_word_count_command_writes_pair_lines(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    _write(scratch, "t.txt", ["a b  a", "", "   ", "val x"])
    out = scratch + "/counts"
    assert cli.main(["word-count", scratch + "/t.txt", out]) == 0
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["(,2)", "(a,2)", "(b,1)", "(val,1)", "(x,1)"]


def test_run_command_passes_parameters(spark, sf001, scratch):
    out = scratch + "/rates"
    cli.main(["run", "delay_rate_by_origin", "--tables", sf001, "--threshold", "80", "--result", out])
    got = spark.read.parquet(out)
    assert got.count() > 0 and got.where("percentageDelay <= 80").count() == 0


def test_jobs_list_their_parameters():
    assert cli.job_parameters(cli.JOBS["keyword_posts"]) == ["keywords"]
    assert cli.job_parameters(cli.JOBS["top_words"]) == ["k"]
    assert text.matching_line_count_job in cli.JOBS.values()


def test_scale_settings_keep_explicit_ones(spark):
    from quarry.session import apply_scale_settings

    apply_scale_settings(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_lines_are_numbered_where_read(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    _write(scratch, "a.txt", ["x", "y"])
    df = read_text_files(spark, scratch)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_delay_rate_command_reads_header_csv(spark, sf001, scratch):
    from quarry.plans import flights as fl
    from quarry.sources.tables import FLIGHT_SCHEMA

    table = spark.read.schema(FLIGHT_SCHEMA).parquet(sf001 + "/flights.parquet")
    table.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(scratch + "/csv")
    cli.main(["delay-rate", scratch + "/csv", "--rule", "arrived", "--out", scratch + "/rates"])
    got = sorted((tuple(r) for r in spark.read.parquet(scratch + "/rates").collect()), key=repr)
    want = sorted((tuple(r) for r in fl.delay_rate_arrived(table).collect()), key=repr)
    assert got == want


def test_explain_prints_the_plan_without_running(spark, sf001, capsys):
    cli.main(["run", "cancelled_flights", "--tables", sf001, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out


def test_current_writes_a_feed_result(spark, scratch):
    from quarry.sources.tables import LINES_SCHEMA

    landing, work = f"{scratch}/landing", f"{scratch}/work"
    spark.createDataFrame([("a", 1, "p q p")], LINES_SCHEMA).write.parquet(landing + "/1")
    cli.main(["follow", "word_counts", "--source", landing + "/*", "--work", work, "--once"])
    cli.main(["current", "word_counts", "--work", work, "--result", scratch + "/now"])
    got = {r["word"]: r["count"] for r in spark.read.parquet(scratch + "/now").collect()}
    assert got == {"p": 2, "q": 1}


def test_numbers_stay_right_when_splits_change_before_the_action(spark, scratch):
    want = []
    for f in range(2):
        lines = [f"f{f} line {i} " + "y" * (i % 37) for i in range(400)]
        _write(scratch, f"part{f}.txt", lines, "\n")
        want += [(f"part{f}.txt", i + 1, v) for i, v in enumerate(lines)]
    df = read_text_files(spark, scratch)
    spark.conf.set("spark.sql.files.minPartitionNum", "40")
    try:
        got = sorted((os.path.basename(r.file), r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert got == sorted(want)
