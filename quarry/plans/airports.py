"""Airports as a network: their weight among all flown routes, and the connections that passengers make there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal, parse_whole
from quarry.functions.text import normalize_name
from quarry.plans.flights import not_cancelled
from quarry.plans.sqltext import decimal_sql, whole_sql
from quarry.session import stored
from quarry.sources.tables import read_flights

# ---------------------------------------------------------------- weights

# Share of an airport's weight that its flights carry on to where they land.
CARRIED = 0.85
# Steps between two looks at how much the weights still grow.
STEPS = 8


def flown_routes(flights: DataFrame) -> DataFrame:
    """Flights flown from each airport to each other (``origin``, ``dest``, ``flights``)."""
    ends = flights.where(not_cancelled()).select(normalize_name("Origin").alias("origin"), normalize_name("Dest").alias("dest"))
    return ends.dropna().groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))


def airport_ranks(flights: DataFrame, precision: float = 1e-7) -> DataFrame:
    """Each airport's ``departures``, ``arrivals`` and ``weight``; the weights add up to 1.

    An airport hands ``CARRIED`` of its weight to the airports it flies to, in
    proportion to the flights; one without departures hands it to all alike.
    What is handed to all alike is the same for each airport, so it only scales
    the result: every step gives 1 to each airport and adds what its arrivals
    bring, and the weights are scaled at the end. The first guess is an
    airport's share of all arrivals, which is close for most networks. What is
    still missing after ``STEPS`` steps is at most a fixed share of what these
    steps changed, which tells when every weight is within ``precision`` of the
    solution, relative to it.
    """
    routes = stored(flown_routes(flights), "routes")
    counted = routes.select(F.col("origin").alias("airport"), F.col("flights").alias("departures"), F.lit(0).alias("arrivals")).unionByName(
        routes.select(F.col("dest").alias("airport"), F.lit(0).alias("departures"), F.col("flights").alias("arrivals")))
    airports = stored(counted.groupBy("airport").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")), "airports")
    shares = stored(routes.join(airports.select(F.col("airport").alias("origin"), "departures"), "origin").select(
        "origin", "dest", (CARRIED * F.col("flights") / F.col("departures")).alias("share")), "route_shares")
    own = airports.select("airport", F.lit(1.0).alias("weight"))
    n, flown = airports.agg(F.count(F.lit(1)), F.sum("arrivals")).first()
    weights = airports.select("airport", (1 + F.col("arrivals") * (CARRIED / (1 - CARRIED) * n / (flown or 1))).alias("weight"))
    missing = CARRIED**STEPS / (1 - CARRIED**STEPS)
    while True:
        before = weights.withColumnRenamed("weight", "before")
        for _ in range(STEPS):
            brought = shares.join(weights, F.col("origin") == F.col("airport")).select(F.col("dest").alias("airport"), (F.col("share") * F.col("weight")).alias("weight"))
            weights = own.unionByName(brought).groupBy("airport").agg(F.sum("weight").alias("weight"))
        weights = stored(weights, "airport_weights")
        changed, total = weights.join(before, "airport").agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
        # Every weight is at least 1 here. Sums of doubles cannot get closer than their rounding.
        if not n or changed * missing <= max(precision / 2, 1e-14 * total):
            return airports.join(weights, "airport").select("airport", "departures", "arrivals", (F.col("weight") / F.lit(total)).alias("weight"))


def airport_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    return airport_ranks(read_flights(spark, folder))


# ---------------------------------------------------------------- connections

# Minutes between a scheduled arrival and the scheduled departure of a connecting flight.
SHORTEST, LONGEST = 30, 120
# A clock reading of up to four digits, hours before minutes; 2400 is the day's end.
CLOCK_TEXT = r"^(([01]?[0-9]|2[0-3])?[0-5]?[0-9]|2400)$"


def clock_minutes(c: str) -> Column:
    """Minutes since midnight of an hhmm text, 2400 being 1440; null for anything else."""
    clock = F.trim(F.col(c))
    number = F.when(clock.rlike(CLOCK_TEXT), clock.try_cast("int"))
    return F.floor(number / 100) * 60 + number % 100


def _scheduled(flights: DataFrame) -> DataFrame:
    """Flown flights with their scheduled times in minutes since 1970."""
    day = F.concat_ws("-", *(F.lpad(parse_whole(c).cast("string"), n, "0") for c, n in (("Year", 4), ("Month", 2), ("DayofMonth", 2)))).try_cast("date")
    leaves, lands = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    times = flights.where(not_cancelled()).select(
        normalize_name("Origin").alias("origin"), normalize_name("Dest").alias("dest"), (F.unix_date(day) * 1440).alias("day"),
        leaves.alias("leaves"), F.when(lands < leaves, lands + 1440).otherwise(lands).alias("lands"),
        parse_decimal("ArrDelay").alias("arrival_delay"), parse_decimal("DepDelay").alias("departure_delay"),
    ).dropna(subset=["origin", "dest", "day", "leaves", "lands"])
    return times.withColumns({"leaves": F.col("day") + F.col("leaves"), "lands": F.col("day") + F.col("lands")}).drop("day")


def _dealt_out(flights: DataFrame, copies: str) -> DataFrame:
    """Flights shuffled by airport and slot, repeated rows as one with their number ``copies``.

    Repeats lie next to each other in the order that the merge join needs
    anyway, so they take neither a shuffle of their own nor a table of all
    distinct rows in memory.
    """
    same = Window.partitionBy("airport", "slot", *(c for c in flights.columns if c not in ("airport", "slot"))).orderBy("slot")
    numbered = flights.repartition("airport", "slot").withColumns({copies: F.row_number().over(same), "next": F.lead("slot").over(same)})
    return numbered.where(F.col("next").isNull()).drop("next")


def missed_connections(flights: DataFrame) -> DataFrame:
    """Possible connections at each airport, and how many of them were missed.

    Flights meet on the airport and a slot of time as long as the range of
    connecting times, so an arrival looks into two slots only, and a hub's
    flights are spread over its slots. Pairs are counted where they are made.
    Both sides read the stored times, so the flights' texts are parsed once.
    """
    span = LONGEST - SHORTEST
    times = stored(_scheduled(flights), "scheduled_flights")
    slot = F.floor((F.col("lands") + SHORTEST) / span)
    first = times.dropna(subset=["arrival_delay"]).select(
        F.col("dest").alias("airport"), F.explode(F.array(slot, slot + 1)).alias("slot"), F.col("origin").alias("came_from"), "lands", "arrival_delay")
    second = times.dropna(subset=["departure_delay"]).select(
        F.col("origin").alias("airport"), F.floor(F.col("leaves") / span).alias("slot"), F.col("dest").alias("goes_to"), "leaves", "departure_delay")
    wait = F.col("leaves") - F.col("lands")
    met = _dealt_out(first, "n").join(_dealt_out(second, "m"), ["airport", "slot"])
    pairs = met.where(wait.between(SHORTEST, LONGEST) & (F.col("came_from") != F.col("goes_to")))
    late = F.col("arrival_delay") - F.col("departure_delay") > wait
    both = F.col("n").cast("bigint") * F.col("m")
    counts = pairs.groupBy("airport").agg(F.sum(both).alias("connections"), F.sum(F.when(late, both).otherwise(0)).alias("missed"))
    return counts.withColumn("percentageMissed", F.col("missed") / F.col("connections") * 100)


def missed_connections_job(spark: SparkSession, folder: str) -> DataFrame:
    return missed_connections(read_flights(spark, folder))


def _clock_sql(c: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({c}), '{CLOCK_TEXT}') THEN CAST(trim({c}) AS INTEGER) // 100 * 60 + CAST(trim({c}) AS INTEGER) % 100 END)"


MISSED_CONNECTIONS_SQL = f"""
WITH read AS (
  SELECT upper(trim(Origin)) AS o, upper(trim(Dest)) AS d, {_clock_sql("CRSDepTime")} AS dep, {_clock_sql("CRSArrTime")} AS arr,
         TRY_CAST(printf('%04d-%02d-%02d', {whole_sql("Year")}, {whole_sql("Month")}, {whole_sql("DayofMonth")}) AS DATE) AS day,
         {decimal_sql("ArrDelay")} AS arr_delay, {decimal_sql("DepDelay")} AS dep_delay
  FROM flights WHERE Cancelled <> '1'),
timed AS (
  SELECT o, d, arr_delay, dep_delay, date_diff('day', DATE '1970-01-01', day) * 1440 + dep AS leaves,
         date_diff('day', DATE '1970-01-01', day) * 1440 + CASE WHEN arr < dep THEN arr + 1440 ELSE arr END AS lands
  FROM read WHERE o IS NOT NULL AND d IS NOT NULL AND day IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL)
SELECT a.d AS airport, count(*) AS connections, count(*) FILTER (a.lands + a.arr_delay > b.leaves + b.dep_delay) AS missed,
       count(*) FILTER (a.lands + a.arr_delay > b.leaves + b.dep_delay) / count(*) * 100 AS percentageMissed
FROM timed a JOIN timed b ON a.d = b.o AND b.d <> a.o AND b.leaves BETWEEN a.lands + {SHORTEST} AND a.lands + {LONGEST}
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL GROUP BY 1
"""
