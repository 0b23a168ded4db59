"""Flight-delay statistics over the 29-column all-text flight table.

Rules shared by the jobs:

* ``Cancelled`` and the delay columns are compared as exact text, so a null
  ``Cancelled`` or delay drops the row under SQL three-valued logic.
* Delays are read with ``parse_decimal``: ``NA``, blanks and junk become null.
* A flight is late when its departure delay is above 0, on time at or below 0,
  unknown when the delay is null; rates are ``late / (late + on time) * 100``.

Every job is one scan and, where it groups, one hash aggregate whose partial
(map-side) step shrinks a skewed key such as a hub airport to one row per task
before the shuffle, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal, parse_whole
from quarry.plans.sqltext import decimal_sql, late_sql, whole_sql
from quarry.session import fresh_folder
from quarry.sources.tables import read_flights

CALENDAR_COLUMNS = ["Year", "Month", "DayofMonth", "DayOfWeek"]


# ---------------------------------------------------------------- expressions


def not_cancelled() -> Column:
    """Cancelled is not the text '1'; null drops the row."""
    return F.col("Cancelled") != "1"


def is_cancelled() -> Column:
    return F.col("Cancelled") == "1"


def known(col: str) -> Column:
    """The delay column is present and not the ``NA`` sentinel."""
    return F.col(col) != "NA"


def late_flag(col: str = "DepDelay") -> Column:
    """1 when late, 0 when on time, null when the delay is unknown."""
    delay = parse_decimal(col)
    return F.when(delay > 0, 1).when(delay <= 0, 0)


def late_or_zero(col: str = "DepDelay") -> Column:
    """1 when late, otherwise 0: unparsable delays count as on time."""
    return F.when(parse_decimal(col) > 0, 1).otherwise(0)


def percent_of(flag: Column) -> Column:
    """Share of 1s among the non-null flags, times 100 (divide first, then multiply)."""
    return F.try_divide(F.sum(flag), F.count(flag)) * 100


# ---------------------------------------------------------------- transforms


def departure_rates(flights: DataFrame, keys: list[str], required: str = "DepDelay") -> DataFrame:
    """Late-departure percentage and known-flight count per ``keys``.

    Keeps uncancelled flights whose ``required`` delay is not ``NA``; groups
    with no known flight get a null rate.
    """
    flag = late_flag("DepDelay")
    return (
        flights.where(not_cancelled() & known(required))
        .groupBy(*keys)
        .agg(F.count(flag).alias("known_flights"), percent_of(flag).alias("percentageDelay"))
    )


def delay_rate_by_origin(flights: DataFrame, threshold: float = 50) -> DataFrame:
    """Origins whose late-departure percentage is strictly above ``threshold``."""
    rates = departure_rates(flights, ["Origin"])
    return rates.where(F.col("percentageDelay") > threshold).select("Origin", "percentageDelay")


def delay_rate_arrived(flights: DataFrame, threshold: float = 50) -> DataFrame:
    """As ``delay_rate_by_origin`` among flights that have an arrival delay."""
    rates = departure_rates(flights, ["Origin"], required="ArrDelay")
    return rates.where(F.col("percentageDelay") > threshold).select("Origin", "percentageDelay")


def delay_rate_ranked(flights: DataFrame, threshold: float = 70) -> DataFrame:
    """Per-origin rate counting unparsable delays as on time, with the origin count.

    ``totalOrigins`` is the number of origins before the threshold, a scalar
    subquery over the per-origin aggregate; the aggregate's shuffle is shared
    by the subquery and the main plan.
    """
    flag = late_or_zero("DepDelay")
    rates = (
        flights.where(not_cancelled() & known("DepDelay"))
        .groupBy("Origin")
        .agg((F.sum(flag) / F.count(F.lit(1)) * 100).alias("percentageDelay"))
    )
    total = rates.select(F.count("percentageDelay")).scalar()
    return (
        rates.withColumn("totalOrigins", total)
        .where(F.col("percentageDelay") > threshold)
        .orderBy("percentageDelay", "Origin")
        .select("Origin", "percentageDelay", "totalOrigins")
    )


def weekday_delay_means(flights: DataFrame) -> DataFrame:
    """Mean arrival and departure delay of uncancelled flights per day of week.

    A day is kept only when it has at least one flight on each side (delay not
    ``NA`` nor null), which is what an inner join of the two per-side means
    gives; here both sides come out of one aggregate over one scan.
    """
    arr_side = known("ArrDelay")
    dep_side = known("DepDelay")
    return (
        flights.where(not_cancelled() & F.col("DayOfWeek").isNotNull())
        .groupBy("DayOfWeek")
        .agg(
            F.count(F.when(arr_side, 1)).alias("_arrivals"),
            F.count(F.when(dep_side, 1)).alias("_departures"),
            F.avg(parse_decimal("ArrDelay")).alias("ArrivalDelayAverage"),
            F.avg(parse_decimal("DepDelay")).alias("DepartureDelayAverage"),
        )
        .where((F.col("_arrivals") > 0) & (F.col("_departures") > 0))
        .orderBy("DayOfWeek")
        .select("DayOfWeek", "ArrivalDelayAverage", "DepartureDelayAverage")
    )


def weekday_delay_means_all(flights: DataFrame) -> DataFrame:
    """Both means per day of week over all flights, cancelled ones included."""
    return (
        flights.where(F.col("DayOfWeek").isNotNull())
        .groupBy("DayOfWeek")
        .agg(
            F.avg(parse_decimal("ArrDelay")).alias("ArrivalDelayAverage"),
            F.avg(parse_decimal("DepDelay")).alias("DepartureDelayAverage"),
        )
        .where(
            F.col("ArrivalDelayAverage").isNotNull() | F.col("DepartureDelayAverage").isNotNull()
        )
    )


def missing_value_audit(flights: DataFrame) -> DataFrame:
    """One row of counts: cancellations and ``NA`` delays and flight numbers."""
    arr_na = F.col("ArrDelay") == "NA"
    dep_na = F.col("DepDelay") == "NA"

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return flights.agg(
        F.count(F.lit(1)).alias("total_rows"),
        n(is_cancelled()).alias("cancelled_rows"),
        n(arr_na).alias("na_arrival_rows"),
        n(dep_na).alias("na_departure_rows"),
        n(F.col("FlightNum") == "NA").alias("na_flightnum_rows"),
        n(arr_na & dep_na).alias("na_both_rows"),
        n(dep_na & (F.col("ArrDelay") != "NA")).alias("na_departure_only_rows"),
        n(arr_na & (F.col("DepDelay") != "NA")).alias("na_arrival_only_rows"),
    )


def typed_flight_delays(flights: DataFrame) -> DataFrame:
    """Typed copy of the columns the delay jobs use; bad text becomes null."""
    ints = ["Year", "Month", "DayofMonth", "DayOfWeek", "FlightNum", "Cancelled", "Diverted"]
    doubles = ["ArrDelay", "DepDelay"]
    order = [
        "Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum", "Origin",
        "Dest", "ArrDelay", "DepDelay", "Cancelled", "CancellationCode", "Diverted",
    ]

    def typed(c: str) -> Column:
        if c in ints:
            return parse_whole(c).alias(c)
        if c in doubles:
            return parse_decimal(c).alias(c)
        return F.col(c)

    return flights.select(*[typed(c) for c in order])


def cancelled_flights(flights: DataFrame) -> DataFrame:
    """The cancelled flights with date, carrier, route and cancellation code."""
    return flights.where(is_cancelled()).select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
        "CancellationCode",
    )


def calendar_values(flights: DataFrame) -> DataFrame:
    """Distinct values of each calendar column, one (column, value) row each.

    The four columns are unpivoted in the scan's stage and deduplicated by one
    aggregate whose partial step keeps only the distinct values of each task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CALENDAR_COLUMNS]
    )
    return flights.select(F.inline(pairs)).distinct()


def delay_rate_by_carrier(flights: DataFrame) -> DataFrame:
    """Late-departure percentage and known-flight count per carrier, no threshold."""
    return (
        departure_rates(flights, ["UniqueCarrier"])
        .where(F.col("known_flights") > 0)
        .select("UniqueCarrier", "known_flights", "percentageDelay")
    )


def origin_weekday_delay_rates(flights: DataFrame) -> DataFrame:
    """Late-departure percentage per origin and day of week."""
    return (
        departure_rates(flights, ["Origin", "DayOfWeek"])
        .where(F.col("known_flights") > 0)
        .select("Origin", "DayOfWeek", "known_flights", "percentageDelay")
    )


def worst_origin_per_weekday(flights: DataFrame) -> DataFrame:
    """Per day of week, every origin at that day's highest late-departure rate.

    The maximum is taken over the aggregated (origin, day) rates, a table of
    at most origins x 7 rows, so the window's partitions are small.
    """
    rates = departure_rates(flights, ["Origin", "DayOfWeek"]).where(
        F.col("DayOfWeek").isNotNull() & F.col("percentageDelay").isNotNull()
    )
    day = Window.partitionBy("DayOfWeek")
    return (
        rates.withColumn("maxPercentage", F.max("percentageDelay").over(day))
        .where(F.col("percentageDelay") == F.col("maxPercentage"))
        .select("DayOfWeek", "Origin", "maxPercentage")
    )


def monthly_delay_means(flights: DataFrame) -> DataFrame:
    """Flights and mean delays of uncancelled flights per year and month."""
    return (
        flights.where(not_cancelled())
        .groupBy("Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(parse_decimal("ArrDelay")).alias("ArrivalDelayAverage"),
            F.avg(parse_decimal("DepDelay")).alias("DepartureDelayAverage"),
        )
    )


def cancellation_code_counts(flights: DataFrame) -> DataFrame:
    """Cancelled flights per cancellation code."""
    return (
        flights.where(is_cancelled())
        .groupBy("CancellationCode")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def approx_delay_median_by_origin(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median departure delay and exact known-flight count per origin.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    partial aggregate ships one sketch per origin and task, never the values;
    its rank error is at most ``n / accuracy``.
    """
    delay = parse_decimal("DepDelay")
    return (
        flights.where(not_cancelled() & known("DepDelay"))
        .select("Origin", delay.alias("delay"))
        .where(F.col("delay").isNotNull())
        .groupBy("Origin")
        .agg(
            F.count(F.lit(1)).alias("known_flights"),
            F.percentile_approx("delay", 0.5, accuracy).alias("median_dep_delay"),
        )
    )


DELAY_CAUSES = {
    "CarrierDelay": "carrier_minutes",
    "WeatherDelay": "weather_minutes",
    "NASDelay": "nas_minutes",
    "SecurityDelay": "security_minutes",
    "LateAircraftDelay": "late_aircraft_minutes",
}


def delay_cause_report(flights: DataFrame) -> DataFrame:
    """Minutes of delay by cause per carrier and month, per carrier (no month) and over all flights (no carrier).

    Months are summed first, so the totals are taken from a few rows per carrier.
    """
    keys = ["UniqueCarrier", "Year", "Month"]
    minutes = flights.select(*keys, *(parse_decimal(c).alias(name) for c, name in DELAY_CAUSES.items()))
    known_cause = F.coalesce(*DELAY_CAUSES.values()).isNotNull()
    monthly = minutes.groupBy(*keys).agg(
        F.count_if(known_cause).alias("delayed_flights"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in DELAY_CAUSES.values()),
    )
    total = monthly.groupingSets([keys, keys[:1], []], *keys)
    return total.agg(*(F.sum(c).alias(c) for c in ("delayed_flights", *DELAY_CAUSES.values())))


# ---------------------------------------------------------------- jobs


def delay_cause_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return delay_cause_report(read_flights(spark, folder))


def delay_rate_by_origin_job(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return delay_rate_by_origin(read_flights(spark, folder), threshold)


def delay_rate_arrived_job(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return delay_rate_arrived(read_flights(spark, folder), threshold)


def delay_rate_ranked_job(spark: SparkSession, folder: str, threshold: float = 70) -> DataFrame:
    return delay_rate_ranked(read_flights(spark, folder), threshold)


def weekday_delay_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_delay_means(read_flights(spark, folder))


def weekday_delay_means_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_delay_means_all(read_flights(spark, folder))


def missing_value_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_value_audit(read_flights(spark, folder))


# The typed table is stored in one folder per year and month, so jobs that
# read a period only list and scan that period's files.
TYPED_PARTITIONS = ["Year", "Month"]


def typed_flight_delays_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed table to ``out`` (a fresh shared folder by default), partitioned by year
    and month, and read it back with its columns in table order.

    Rows whose year or month did not parse land in the default (null) partition.
    """
    out = out or fresh_folder(spark, "typed_flight_delays")
    typed = typed_flight_delays(read_flights(spark, folder))
    typed.write.mode("errorifexists").partitionBy(*TYPED_PARTITIONS).parquet(out)
    return spark.read.schema(typed.schema).parquet(out).select(*typed.columns)


def cancelled_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_flights(read_flights(spark, folder))


def calendar_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_values(read_flights(spark, folder))


def delay_rate_by_carrier_job(spark: SparkSession, folder: str) -> DataFrame:
    return delay_rate_by_carrier(read_flights(spark, folder))


def origin_weekday_delay_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return origin_weekday_delay_rates(read_flights(spark, folder))


def worst_origin_per_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return worst_origin_per_weekday(read_flights(spark, folder))


def monthly_delay_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_delay_means(read_flights(spark, folder))


def cancellation_code_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_code_counts(read_flights(spark, folder))


def approx_delay_median_by_origin_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delay_median_by_origin(read_flights(spark, folder))


# ---------------------------------------------------------------- result SQL

_LATE = late_sql("DepDelay")
_ARR = decimal_sql("ArrDelay")
_DEP = decimal_sql("DepDelay")

DELAY_RATE_BY_ORIGIN_SQL = f"""
SELECT Origin, percentageDelay FROM (
  SELECT Origin, CAST(sum({_LATE}) AS DOUBLE) / count({_LATE}) * 100 AS percentageDelay
  FROM flights WHERE Cancelled <> '1' AND DepDelay <> 'NA' GROUP BY Origin)
WHERE percentageDelay > 50
"""

DELAY_RATE_ARRIVED_SQL = f"""
SELECT Origin, percentageDelay FROM (
  SELECT Origin, CAST(sum({_LATE}) AS DOUBLE) / count({_LATE}) * 100 AS percentageDelay
  FROM flights WHERE Cancelled <> '1' AND ArrDelay <> 'NA' GROUP BY Origin)
WHERE percentageDelay > 50
"""

DELAY_RATE_RANKED_SQL = f"""
WITH r AS (
  SELECT Origin,
         CAST(sum(CASE WHEN {_DEP} > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 100
           AS percentageDelay
  FROM flights WHERE Cancelled <> '1' AND DepDelay <> 'NA' GROUP BY Origin)
SELECT Origin, percentageDelay, (SELECT count(*) FROM r) AS totalOrigins
FROM r WHERE percentageDelay > 70 ORDER BY percentageDelay, Origin
"""

WEEKDAY_DELAY_MEANS_SQL = f"""
SELECT DayOfWeek, avg({_ARR}) AS ArrivalDelayAverage, avg({_DEP}) AS DepartureDelayAverage
FROM flights WHERE Cancelled <> '1' AND DayOfWeek IS NOT NULL
GROUP BY DayOfWeek
HAVING count(CASE WHEN ArrDelay <> 'NA' THEN 1 END) > 0
   AND count(CASE WHEN DepDelay <> 'NA' THEN 1 END) > 0
ORDER BY DayOfWeek
"""

WEEKDAY_DELAY_MEANS_ALL_SQL = f"""
SELECT DayOfWeek, avg({_ARR}) AS ArrivalDelayAverage, avg({_DEP}) AS DepartureDelayAverage
FROM flights WHERE DayOfWeek IS NOT NULL
GROUP BY DayOfWeek
HAVING avg({_ARR}) IS NOT NULL OR avg({_DEP}) IS NOT NULL
"""

MISSING_VALUE_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       count(CASE WHEN Cancelled = '1' THEN 1 END) AS cancelled_rows,
       count(CASE WHEN ArrDelay = 'NA' THEN 1 END) AS na_arrival_rows,
       count(CASE WHEN DepDelay = 'NA' THEN 1 END) AS na_departure_rows,
       count(CASE WHEN FlightNum = 'NA' THEN 1 END) AS na_flightnum_rows,
       count(CASE WHEN ArrDelay = 'NA' AND DepDelay = 'NA' THEN 1 END) AS na_both_rows,
       count(CASE WHEN DepDelay = 'NA' AND ArrDelay <> 'NA' THEN 1 END) AS na_departure_only_rows,
       count(CASE WHEN ArrDelay = 'NA' AND DepDelay <> 'NA' THEN 1 END) AS na_arrival_only_rows
FROM flights
"""

TYPED_FLIGHT_DELAYS_SQL = f"""
SELECT {whole_sql("Year")} AS Year, {whole_sql("Month")} AS Month,
       {whole_sql("DayofMonth")} AS DayofMonth, {whole_sql("DayOfWeek")} AS DayOfWeek,
       UniqueCarrier, {whole_sql("FlightNum")} AS FlightNum, Origin, Dest,
       {_ARR} AS ArrDelay, {_DEP} AS DepDelay, {whole_sql("Cancelled")} AS Cancelled,
       CancellationCode, {whole_sql("Diverted")} AS Diverted
FROM flights
"""

CANCELLED_FLIGHTS_SQL = """
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CancellationCode
FROM flights WHERE Cancelled = '1'
"""

CALENDAR_VALUES_SQL = """
SELECT DISTINCT 'Year' AS "column", Year AS value FROM flights
UNION SELECT DISTINCT 'Month', Month FROM flights
UNION SELECT DISTINCT 'DayofMonth', DayofMonth FROM flights
UNION SELECT DISTINCT 'DayOfWeek', DayOfWeek FROM flights
"""

DELAY_RATE_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier, count({_LATE}) AS known_flights,
       CAST(sum({_LATE}) AS DOUBLE) / count({_LATE}) * 100 AS percentageDelay
FROM flights WHERE Cancelled <> '1' AND DepDelay <> 'NA'
GROUP BY UniqueCarrier HAVING count({_LATE}) > 0
"""

ORIGIN_WEEKDAY_DELAY_RATES_SQL = f"""
SELECT Origin, DayOfWeek, count({_LATE}) AS known_flights,
       CAST(sum({_LATE}) AS DOUBLE) / count({_LATE}) * 100 AS percentageDelay
FROM flights WHERE Cancelled <> '1' AND DepDelay <> 'NA'
GROUP BY Origin, DayOfWeek HAVING count({_LATE}) > 0
"""

WORST_ORIGIN_PER_WEEKDAY_SQL = f"""
WITH r AS (
  SELECT Origin, DayOfWeek, CAST(sum({_LATE}) AS DOUBLE) / count({_LATE}) * 100 AS pct
  FROM flights WHERE Cancelled <> '1' AND DepDelay <> 'NA' AND DayOfWeek IS NOT NULL
  GROUP BY Origin, DayOfWeek HAVING count({_LATE}) > 0),
m AS (SELECT DayOfWeek, max(pct) AS maxPercentage FROM r GROUP BY DayOfWeek)
SELECT r.DayOfWeek, r.Origin, m.maxPercentage
FROM r JOIN m ON r.DayOfWeek = m.DayOfWeek AND r.pct = m.maxPercentage
"""

MONTHLY_DELAY_MEANS_SQL = f"""
SELECT Year, Month, count(*) AS flights,
       avg({_ARR}) AS ArrivalDelayAverage, avg({_DEP}) AS DepartureDelayAverage
FROM flights WHERE Cancelled <> '1' GROUP BY Year, Month
"""

CANCELLATION_CODE_COUNTS_SQL = """
SELECT CancellationCode, count(*) AS flights FROM flights WHERE Cancelled = '1'
GROUP BY CancellationCode
"""
