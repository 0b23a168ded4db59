import os

from quarry.plans import flights as fl
from quarry.plans import people as pe
from quarry.sources.csv import read_csv
from quarry.sources.tables import FLIGHT_SCHEMA


def _csv_copy(df, path):
    """Write ``df`` as header CSV keeping outer spaces, and empty text apart from null."""
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def test_delay_rates_from_header_csv_equal_the_table(spark, sf001, scratch):
    flights = spark.read.schema(FLIGHT_SCHEMA).parquet(sf001 + "/flights.parquet")
    _csv_copy(flights, scratch + "/flights")
    from_csv = read_csv(spark, scratch + "/flights", header=True, schema=FLIGHT_SCHEMA)
    for rule in (fl.delay_rate_by_origin, fl.delay_rate_arrived, fl.delay_rate_ranked):
        got = sorted((tuple(r) for r in rule(from_csv).collect()), key=repr)
        want = sorted((tuple(r) for r in rule(flights).collect()), key=repr)
        assert got == want


def test_people_from_csv_bound_by_name(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    # The column order differs from the record type; binding is by name.
    with open(scratch + "/people.csv", "w", encoding="utf-8") as fh:
        fh.write("age,firstName,lastName,country\n")
        for age in (24, 23, 22, 23, 23, 22, 25):
            fh.write(f"{age},Ann,Lee,NL\n")
    people = pe.read_people_csv(spark, scratch + "/people.csv")
    assert people.columns == ["firstName", "lastName", "country", "age"]
    row = pe.average_age(people).first()
    assert row["average_age_text"] == "23.14" and abs(row["average_age"] - 162 / 7) < 1e-12


def test_malformed_rows_dropped_whatever_columns_are_read(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    with open(scratch + "/r.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    df = read_csv(spark, scratch + "/r.csv")
    assert df.count() == 1 and df.select("a").count() == 1 and len(df.collect()) == 1


def test_without_header_the_first_line_is_data(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    with open(scratch + "/n.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2\n")
    df = read_csv(spark, scratch + "/n.csv", header=False)
    assert df.count() == 2 and df.columns == ["_c0", "_c1"]
