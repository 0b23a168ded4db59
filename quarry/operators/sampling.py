"""Exact-size sampling with replacement, repeatable by seed.

``DataFrame.sample`` draws a fraction, not a count. Here ``n`` numbers are
drawn below the row count, and each stands for a row by a fixed order that
depends on the rows' contents alone: first by a hash of all columns, cut into
buckets, then by the columns themselves. So the same seed gives the same rows
however the table is stored, split or scanned.

One pass counts the rows per bucket. Only buckets that hold a drawn number are
then ordered, and equal rows count as one with a weight, so a row that makes
up a large share of the table is no more work than another.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets that rows are addressed by; each is ordered by itself.
BUCKETS = 1 << 14


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows of ``df`` drawn uniformly with replacement (none when ``df`` is empty)."""
    spark = df.sparkSession
    columns = [F.col(f"`{c}`") for c in df.columns]
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int").alias("_bucket")
    sizes = dict(df.groupBy(bucket).count().collect())  # at most BUCKETS rows
    total = sum(sizes.values())
    if n <= 0 or total == 0:
        return df.limit(0)

    order = sorted(sizes)
    starts = [0, *accumulate(sizes[b] for b in order)]
    places = spark.createDataFrame(
        [(b, starts[i], sizes[b], block) for i, b in enumerate(order)
         for block in range(starts[i] * BUCKETS // total, (starts[i + 1] - 1) * BUCKETS // total + 1)],
        "_bucket int, _start long, _size long, _block long",
    )
    draws = spark.range(n).select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_number"))
    block = F.floor(F.col("_number").cast("decimal(38,0)") * BUCKETS / total).cast("long")
    drawn = draws.withColumn("_block", block).join(F.broadcast(places), "_block").where(
        (F.col("_number") >= F.col("_start")) & (F.col("_number") < F.col("_start") + F.col("_size"))
    ).groupBy("_bucket", (F.col("_number") - F.col("_start")).alias("_place")).agg(F.count(F.lit(1)).alias("_times"))

    wanted = df.select(*columns, bucket).join(drawn.select("_bucket").distinct(), "_bucket", "left_semi")
    distinct = wanted.groupBy("_bucket", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    end = F.sum("_copies").over(Window.partitionBy("_bucket").orderBy(*columns))
    spans = distinct.withColumn("_end", end)
    hit = (F.col("_place") < F.col("_end")) & (F.col("_place") >= F.col("_end") - F.col("_copies"))
    return spans.join(drawn, "_bucket").where(hit).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_time")).select(*columns)
