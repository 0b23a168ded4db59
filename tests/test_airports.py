"""Weights of airports against a direct solution, and connections against plain SQL and worked-out cases."""

import numpy as np
import pytest

from quarry.plans import airports as ap
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA, read_flights
from tests.helpers import duck, duck_rows, spark_rows


def flight(origin, dest, **known):
    row = {"Year": "2016", "Month": "2", "DayofMonth": "28", "Cancelled": "0", "Origin": origin, "Dest": dest, **known}
    return tuple(row.get(c) for c in FLIGHT_COLUMNS)


def solved(routes):
    """The weights by solving the linear equations."""
    codes = sorted({c for r in routes for c in r[:2]})
    n = len(codes)
    share = np.zeros((n, n))
    for a, b, flown in routes:
        share[codes.index(b), codes.index(a)] = flown
    out = share.sum(0)
    share = np.where(out > 0, share / np.where(out, out, 1), 1 / n)
    return dict(zip(codes, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n)), strict=True))


def test_weights_solve_the_equations(spark, sf001):
    flights = read_flights(spark, sf001)
    want = solved([tuple(r) for r in ap.flown_routes(flights).collect()])
    got = {r.airport: r.weight for r in ap.airport_ranks(flights).collect()}
    assert got == pytest.approx(want, rel=1e-6) and sum(got.values()) == pytest.approx(1)


def test_weights_of_a_chain_with_a_dead_end(spark):
    rows = [flight("a ", "B"), flight("A", "b"), flight("B", "C"), flight("C", "D"), flight("D", "D"), flight("D", "E"), flight("A", "X", Cancelled="1"), flight(None, "Y")]
    got = {r.airport: r for r in ap.airport_ranks(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()}
    want = solved([("A", "B", 2), ("B", "C", 1), ("C", "D", 1), ("D", "D", 1), ("D", "E", 1)])
    assert {a: r.weight for a, r in got.items()} == pytest.approx(want, rel=1e-6)
    assert (got["D"].departures, got["D"].arrivals, got["E"].departures) == (2, 2, 0)
    assert ap.airport_ranks(spark.createDataFrame([], FLIGHT_SCHEMA)).count() == 0


def test_connections_equal_the_sql(spark, sf001):
    got = spark_rows(ap.missed_connections_job(spark, sf001))
    assert got and got == duck_rows(duck(sf001), ap.MISSED_CONNECTIONS_SQL)


def test_connections_at_the_edges(spark):
    first = flight("A", "H", CRSDepTime="2300", CRSArrTime="10", ArrDelay="40.5", DepDelay="NA")  # lands on the 29th at 00:10
    onward = [("40", "B", "10"), ("210", "C", "0"), ("39", "B", "0"), ("211", "B", "0"), ("100", "A", "0"), ("100", "D", "x"), ("0060", "E", "0")]
    rows = [first, *(flight("h ", d, DayofMonth="29", CRSDepTime=t, CRSArrTime="2400", DepDelay=late, ArrDelay="NA") for t, d, late in onward)]
    got = ap.missed_connections(spark.createDataFrame([*rows, first], FLIGHT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("H", 4, 2, 50.0)]


def test_repeated_flights_count_each_time(spark):
    first = flight("A", "H", CRSDepTime="800", CRSArrTime="900", ArrDelay="61", DepDelay="0")
    onward = flight("H", "B", CRSDepTime="1000", CRSArrTime="1100", ArrDelay="0", DepDelay="0")
    other = flight("H", "B", CRSDepTime="1000", CRSArrTime="1100", ArrDelay="0", DepDelay="1.5")
    unknown = [flight(None, "H", CRSDepTime="800", CRSArrTime="900", ArrDelay="0"), flight("A", "H", CRSDepTime="800", ArrDelay="0"),
               flight("A", "H", CRSDepTime="800", CRSArrTime="900"), flight("H", "B", CRSDepTime="1000", CRSArrTime="1100"),
               flight("A", "H", CRSDepTime="800", CRSArrTime="900", ArrDelay="0", Cancelled=None)]
    rows = [*[first] * 2, *[onward] * 3, other, *unknown * 2]
    assert [tuple(r) for r in ap.missed_connections(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()] == [("H", 8, 6, 75.0)]
    assert ap.missed_connections(spark.createDataFrame(unknown, FLIGHT_SCHEMA)).count() == 0


def test_connections_parse_and_shuffle_once(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")  # as if both sides were large
    try:
        plan = ap.missed_connections(spark.createDataFrame([flight("A", "H")], FLIGHT_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 3  # arrivals, departures, counts
    assert "regexp_replace" not in plan and plan.count("FileScan") == 2  # both sides read parsed times
