import pytest
from pyspark.sql import functions as F

from quarry.plans import flights as fl
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows


def flight_rows(spark, rows):
    """Flights with only the given fields set; the rest of the 29 columns are null."""
    full = []
    for r in rows:
        full.append(tuple(r.get(c) for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


@pytest.fixture()
def variants(spark):
    """One origin and weekday; rows that tell the three delay-rate rules apart."""
    base = {"Origin": "AAA", "DayOfWeek": "1", "Year": "2016", "Month": "1", "FlightNum": "1",
            "UniqueCarrier": "XX", "DayofMonth": "1"}
    spec = [("10", "5", "0"), ("0", "-3", "0"), ("20", "NA", "0"), ("bad", "1", "0"), ("30", "NA", "1"),
            ("NA", "NA", "1")]
    return flight_rows(spark, [dict(base, DepDelay=d, ArrDelay=a, Cancelled=c) for d, a, c in spec])


def test_three_rate_rules_differ(variants):
    by_origin = fl.departure_rates(variants, ["Origin"]).first()
    assert by_origin["percentageDelay"] == pytest.approx(200 / 3)
    assert fl.departure_rates(variants, ["Origin"], required="ArrDelay").first()["percentageDelay"] == 50.0
    ranked = fl.delay_rate_ranked(variants, threshold=0).first()
    assert ranked["percentageDelay"] == 50.0 and ranked["totalOrigins"] == 1
    assert fl.delay_rate_by_origin(variants, 50).count() == 1
    assert fl.delay_rate_arrived(variants, 50).count() == 0
    assert fl.delay_rate_ranked(variants, 50).count() == 0


def test_weekday_means_and_audit(variants):
    r = fl.weekday_delay_means(variants).first()
    assert (r["ArrivalDelayAverage"], r["DepartureDelayAverage"]) == (1.0, 10.0)
    r = fl.weekday_delay_means_all(variants).first()
    assert (r["ArrivalDelayAverage"], r["DepartureDelayAverage"]) == (1.0, 15.0)
    a = fl.missing_value_audit(variants).first()
    assert (a["cancelled_rows"], a["na_arrival_rows"], a["na_departure_rows"]) == (2, 3, 1)
    assert (a["na_both_rows"], a["na_arrival_only_rows"], a["na_departure_only_rows"]) == (1, 2, 0)


def test_nulls_drop_rows_and_group_alone(spark):
    rows = flight_rows(spark, [
        {"Origin": None, "DepDelay": "5", "Cancelled": "0", "DayOfWeek": "2"},
        {"Origin": "BBB", "DepDelay": None, "Cancelled": "0", "DayOfWeek": "2"},
        {"Origin": "BBB", "DepDelay": "5", "Cancelled": None, "DayOfWeek": "2"},
        {"Origin": "BBB", "DepDelay": "-5", "Cancelled": "0", "DayOfWeek": None},
    ])
    got = {r["Origin"]: r["percentageDelay"] for r in fl.delay_rate_by_origin(rows, 50).collect()}
    assert got == {None: 100.0}
    worst = fl.worst_origin_per_weekday(rows).collect()
    assert [(r["DayOfWeek"], r["Origin"]) for r in worst] == [("2", None)]


def test_empty_table_audit_gives_zeros(spark):
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert tuple(fl.missing_value_audit(empty).first()) == (0,) * 8


def test_worst_origin_keeps_ties(spark):
    rows = flight_rows(spark, [
        {"Origin": o, "DepDelay": d, "Cancelled": "0", "DayOfWeek": "3"}
        for o, d in [("A", "5"), ("B", "9"), ("C", "-1")]
    ])
    got = sorted((r["Origin"], r["maxPercentage"]) for r in fl.worst_origin_per_weekday(rows).collect())
    assert got == [("A", 100.0), ("B", 100.0)]


def test_median_within_rank_error(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.randint(-30, 90) for _ in range(2001)]
    rows = flight_rows(spark, [{"Origin": "H", "DepDelay": str(v), "Cancelled": "0"} for v in values])
    r = fl.approx_delay_median_by_origin(rows).first()
    ordered = sorted(values)
    n = len(values)
    target = -(-n // 2)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == r["median_dep_delay"]]
    assert r["known_flights"] == n
    assert any(abs(k - target) <= 0.01 * n for k in ranks)


SQL_CASES = [
    ("delay_rate_by_origin", fl.delay_rate_by_origin_job, fl.DELAY_RATE_BY_ORIGIN_SQL, False),
    ("delay_rate_by_origin_arrived", fl.delay_rate_arrived_job, fl.DELAY_RATE_ARRIVED_SQL, False),
    ("delay_rate_by_origin_ranked", fl.delay_rate_ranked_job, fl.DELAY_RATE_RANKED_SQL, True),
    ("weekday_delay_means", fl.weekday_delay_means_job, fl.WEEKDAY_DELAY_MEANS_SQL, True),
    ("weekday_delay_means_all", fl.weekday_delay_means_all_job, fl.WEEKDAY_DELAY_MEANS_ALL_SQL, False),
    ("flight_missing_value_audit", fl.missing_value_audit_job, fl.MISSING_VALUE_AUDIT_SQL, False),
    ("typed_flight_delays", fl.typed_flight_delays_job, fl.TYPED_FLIGHT_DELAYS_SQL, False),
    ("cancelled_flights", fl.cancelled_flights_job, fl.CANCELLED_FLIGHTS_SQL, False),
    ("flight_calendar_values", fl.calendar_values_job, fl.CALENDAR_VALUES_SQL, False),
    ("delay_rate_by_carrier", fl.delay_rate_by_carrier_job, fl.DELAY_RATE_BY_CARRIER_SQL, False),
    ("origin_weekday_delay_rates", fl.origin_weekday_delay_rates_job, fl.ORIGIN_WEEKDAY_DELAY_RATES_SQL, False),
    ("worst_origin_per_weekday", fl.worst_origin_per_weekday_job, fl.WORST_ORIGIN_PER_WEEKDAY_SQL, False),
    ("monthly_delay_means", fl.monthly_delay_means_job, fl.MONTHLY_DELAY_MEANS_SQL, False),
    ("cancellation_code_counts", fl.cancellation_code_counts_job, fl.CANCELLATION_CODE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_result_sql(spark, sf001, name, job, sql, ordered):
    con = duck(sf001)
    assert spark_rows(job(spark, sf001), ordered) == duck_rows(con, sql, ordered)


def test_one_scan_per_aggregate_job(spark, sf001):
    for job in (fl.missing_value_audit_job, fl.weekday_delay_means_job, fl.weekday_delay_means_all_job):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1, plan
        assert "Python" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = fl.delay_rate_by_origin_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<DepDelay:string,Origin:string,Cancelled:string>" in plan
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(DepDelay), Not(EqualTo(Cancelled,1))" in plan


def test_typed_table_is_partitioned_by_year_and_month(spark, sf001, scratch):
    out = scratch + "/typed"
    typed = fl.typed_flight_delays_job(spark, sf001, out)
    assert typed.columns[:2] == ["Year", "Month"] and dict(typed.dtypes)["Year"] == "int"
    one_month = typed.where("Year = 2016 AND Month = 3")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan
    direct = fl.typed_flight_delays(spark.read.parquet(sf001 + "/flights.parquet"))
    assert one_month.count() == direct.where("Year = 2016 AND Month = 3").count() > 0
