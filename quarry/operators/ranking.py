"""Top-k rows per group, and the rows at their group's maximum.

``row_number`` over a window partitioned by the group and filtered to the
first ``k`` plans as a ``WindowGroupLimit``: each task keeps only its best
``k`` rows per group before the shuffle, so a group with many rows does not
move or sort all of them.

Rows at their group's maximum are found with an aggregate joined back to the
rows, not with a window over the whole group: the aggregate's partial step
shrinks a huge group to one row per task, and the join keeps every tied row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1.. in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rows_at_group_max(df: DataFrame, key: str, value: str, *extra: Column, max_name: str = "Max") -> DataFrame:
    """Every row whose ``value`` equals the largest ``value`` of its ``key`` group, ties and repeats kept.

    The result has the row's columns, the group maximum as ``max_name`` and
    any ``extra`` aggregates of the group (aliased by the caller). Rows with a
    null ``key`` or ``value`` never match, as in an equi-join. The aggregate
    has one row per group; adaptive execution broadcasts it when it proves
    small at run time, and otherwise the join is keyed on (key, maximum), so a
    big group spreads over many tasks.
    """
    stats = df.groupBy(key).agg(F.max(value).alias(max_name), *extra)
    on = (df[key] == stats[key]) & (df[value] == stats[max_name])
    return df.join(stats, on, "inner").select(df["*"], *[stats[c] for c in stats.columns if c != key])
