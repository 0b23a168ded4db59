from collections import Counter

from quarry.operators.sampling import sample_exact
from quarry.sources.tables import BABY_NAMES_SCHEMA


def test_exact_size_repeatable_and_from_input(spark):
    rows = [(2010 + i % 3, f"N{i}", "c", "F", i) for i in range(50)] + [(2010, "N0", "c", "F", 0)]
    df = spark.createDataFrame(rows, BABY_NAMES_SCHEMA).repartition(5)
    df = df.cache()
    a = [tuple(r) for r in sample_exact(df, 7, 11).collect()]
    b = [tuple(r) for r in sample_exact(df, 7, 11).collect()]
    assert len(a) == 7 and sorted(a) == sorted(b)
    assert set(a) <= set(rows)
    assert sample_exact(df, 0, 1).count() == 0


def test_empty_table_gives_no_rows(spark):
    assert sample_exact(spark.createDataFrame([], BABY_NAMES_SCHEMA), 3, 1).count() == 0


def test_draws_are_roughly_uniform(spark):
    df = spark.range(10).selectExpr("id AS k")
    counts = Counter(r["k"] for r in sample_exact(df, 5000, 3).collect())
    assert set(counts) == set(range(10))
    assert max(counts.values()) < 600 and min(counts.values()) > 400


def test_job_reads_whole_table(spark, sf001):
    from quarry.plans.people import baby_name_sample_exact_job

    out = baby_name_sample_exact_job(spark, sf001, n=25, seed=5).collect()
    src = {tuple(r) for r in spark.read.parquet(sf001 + "/baby_names.parquet").collect()}
    assert len(out) == 25 and all(tuple(r) in src for r in out)


def test_same_rows_however_the_table_is_split(spark, scratch):
    rows = [(2010 + i % 3, f"N{i % 40}", None if i % 7 else "c", "F", i % 5) for i in range(300)]
    spark.createDataFrame(rows, BABY_NAMES_SCHEMA).repartition(6).write.parquet(scratch + "/t")
    draws = []
    for slots in ("1", "4", "16"):
        spark.conf.set("spark.sql.files.minPartitionNum", slots)
        try:
            sample = sample_exact(spark.read.parquet(scratch + "/t"), 100, 8)
            spark.conf.set("spark.sql.files.minPartitionNum", "9")
            draws.append(sorted(map(str, sample.collect())))
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(draws[0]) == 100 and draws[0] == draws[1] == draws[2]
