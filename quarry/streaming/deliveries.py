"""Delivering a result that keeps changing, each part of it once.

The result of a long-running job is a table of small groups of rows, such as
the ranking of each window. Every delivery appends the groups that are new or
differ from what was delivered last, under the next delivery number; nothing
else is written again. A group is one row of the delivered table, so it is
there as a whole or not at all, and a delivery that was cut short is completed
by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.running import exists


def deliver(result: DataFrame, folder: str, keys: list[str], order: str) -> DataFrame:
    """Append to ``folder`` what changed in ``result`` since the last delivery; everything delivered so far comes back.

    ``keys`` name a group and ``order`` numbers its rows. Groups must be small,
    as each is held in one row, and must not disappear from later results.
    """
    spark, values = result.sparkSession, [order, *(c for c in result.columns if c not in (*keys, order))]
    groups = result.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*values))).alias("rows"))
    number = 1
    if exists(spark, folder):
        number += spark.read.parquet(folder).agg(F.max("delivery")).first()[0] or 0
        known = latest(spark, folder, keys).withColumnRenamed("rows", "known")
        groups = groups.join(known, keys, "left").where(~F.col("rows").eqNullSafe(F.col("known"))).drop("known")
    groups.withColumn("delivery", F.lit(number)).write.mode("append").parquet(folder)
    return latest(spark, folder, keys).select(*keys, F.inline("rows")).select(*result.columns)


def latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Each group as it was delivered last: ``keys`` and ``rows``."""
    return spark.read.parquet(folder).groupBy(*keys).agg(F.max_by("rows", "delivery").alias("rows"))


def delivered_since(spark: SparkSession, folder: str, keys: list[str], delivery: int) -> DataFrame:
    """The rows of all groups delivered after number ``delivery``, with the number of their delivery."""
    return spark.read.parquet(folder).where(F.col("delivery") > delivery).select("delivery", *keys, F.inline("rows"))
