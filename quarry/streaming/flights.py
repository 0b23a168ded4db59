"""Flight streams: loading extract lines as files arrive, and a running delay rate.

The line load uses the file sink, which commits each batch's files exactly
once through its own log; rows and quarantined lines go to one output
partitioned by ``outcome``, as in the batch load. The delay rate keeps each
origin's late and known departures in the stream's state and derives the
percentage from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.flights import known, late_flag, not_cancelled
from quarry.session import fresh_folder, table_path
from quarry.sources import lines as L
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LINES_SCHEMA
from quarry.streaming.running import keep_totals, read_totals, run, stream_table

DELAYS_SCHEMA = T.StructType(
    [
        T.StructField("Origin", T.StringType()),
        T.StructField("late", T.LongType()),
        T.StructField("known", T.LongType()),
    ]
)


def stream_flight_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Load arriving extract lines into ``out`` (partitioned by outcome) with the file sink."""
    load = L.load_flight_lines(lines)
    ok = F.col("problem").isNull()
    rows = load.parsed.select(
        F.when(ok, F.lit(L.LOADED)).otherwise(F.lit(L.QUARANTINED)).alias("outcome"),
        "file",
        "line_no",
        *[F.when(ok, F.col(c)).alias(c) for c in FLIGHT_COLUMNS],
        F.when(~ok, F.col("value")).alias("value"),
        "problem",
    )
    return run(rows.writeStream.format("parquet").partitionBy("outcome").option("path", out), checkpoint, trigger)


def flight_lines_stream_load_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load arriving extract lines; give the same ``work`` folder again to resume from saved progress."""
    work = work or fresh_folder(spark, "flight_lines_stream")
    lines = stream_table(spark, table_path(folder, "flight_lines"), LINES_SCHEMA)
    stream_flight_lines(lines, f"{work}/table", f"{work}/checkpoint")
    return L.read_loaded(spark, f"{work}/table", FLIGHT_COLUMNS)


def departure_counts(flights: DataFrame) -> DataFrame:
    """Late and known departures per origin."""
    flag = late_flag("DepDelay")
    return (
        flights.where(not_cancelled() & known("DepDelay"))
        .groupBy("Origin")
        .agg(F.sum(flag).cast("bigint").alias("late"), F.count(flag).alias("known"))
    )


def stream_departure_counts(flights: DataFrame, checkpoint: str, trigger: dict | None = None):
    return keep_totals(departure_counts(flights), checkpoint, trigger)


def current_delay_rates(spark: SparkSession, checkpoint: str, threshold: float = 50) -> DataFrame:
    """Per-origin percentage over all flights so far, origins strictly above ``threshold``."""
    return read_totals(spark, checkpoint, DELAYS_SCHEMA).select(
        "Origin", (F.try_divide(F.col("late"), F.col("known")) * 100).alias("percentageDelay")
    ).where(F.col("percentageDelay") > threshold)


def delay_rate_by_origin_stream_job(spark: SparkSession, folder: str, threshold: float = 50,
                                    work: str | None = None) -> DataFrame:
    """Running delay rates; give the same ``work`` folder again to resume from saved progress."""
    work = work or fresh_folder(spark, "delay_rate_stream")
    stream_departure_counts(stream_table(spark, table_path(folder, "flights"), FLIGHT_SCHEMA), f"{work}/checkpoint")
    return current_delay_rates(spark, f"{work}/checkpoint", threshold)
