"""Menu statistics: per-category leaders, maxima and means of the calorie field.

Field 1 is the category, field 2 the item and field 4 the measure (calories).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import rows_at_group_max
from quarry.plans.loads import MENU_ROWS_SQL
from quarry.sources.lines import load_menu_lines
from quarry.sources.tables import read_table


def menu_items(lines: DataFrame) -> DataFrame:
    """Loaded menu rows as Category, SubCategory and measure."""
    return load_menu_lines(lines).rows().select(
        F.col("`1`").alias("Category"), F.col("`2`").alias("SubCategory"), F.col("`4`").alias("measure")
    )


def category_max_mean(items: DataFrame) -> DataFrame:
    """Item count, maximum and mean measure per category."""
    return items.groupBy("Category").agg(
        F.count(F.lit(1)).alias("items"),
        F.max("measure").alias("Max"),
        F.avg("measure").alias("Average"),
    )


def category_leaders(items: DataFrame) -> DataFrame:
    """Every row at its category's maximum measure, with the category's Max and Average.

    The per-category aggregate (partial, then final) is joined back to the rows
    on (category, measure = Max), which keeps all ties and repeats.
    """
    leaders = rows_at_group_max(items, "Category", "measure", F.avg("measure").alias("Average"))
    return leaders.select("Category", "SubCategory", "Max", "Average")


def menu_category_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_leaders(menu_items(read_table(spark, folder, "menu_lines")))


def menu_category_max_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_max_mean(menu_items(read_table(spark, folder, "menu_lines")))


# ---------------------------------------------------------------- result SQL

MENU_CATEGORY_MAX_MEAN_SQL = MENU_ROWS_SQL + """
SELECT "1" AS Category, count(*) AS items, max("4") AS Max, avg("4") AS Average FROM menu GROUP BY "1"
"""

MENU_CATEGORY_LEADERS_SQL = MENU_ROWS_SQL + """,
s AS (SELECT "1" AS c, max("4") AS mx, avg("4") AS av FROM menu GROUP BY "1")
SELECT menu."1" AS Category, menu."2" AS SubCategory, s.mx AS Max, s.av AS Average
FROM menu JOIN s ON menu."1" = s.c AND menu."4" = s.mx
"""
