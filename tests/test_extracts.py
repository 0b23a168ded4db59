import pytest

from quarry.plans import extracts as ex
from quarry.sources.tables import FLIGHT_HEADER, LINES_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows


def test_rates_from_lines_skip_every_header(spark):
    good = ",".join(["2016", "1", "1", "5"] + ["x"] * 11 + ["10", "AAA", "BBB", "1", "2", "3", "0"] + ["y"] * 7)
    on_time = good.replace(",10,AAA,", ",-1,AAA,")
    lines = spark.createDataFrame(
        [
            ("a", 1, FLIGHT_HEADER),
            ("a", 2, good),
            ("a", 3, on_time),
            ("a", 4, FLIGHT_HEADER + "\r"),
            ("a", 5, good + "\r"),
            ("b", 1, FLIGHT_HEADER),
            ("b", 2, "1,2,3"),
        ],
        LINES_SCHEMA,
    )
    got = [tuple(r) for r in ex.delay_rate_by_origin_from_extracts(lines, 50).collect()]
    assert got == [("AAA", 2 / 3 * 100)]
    ranked = [tuple(r) for r in ex.delay_rate_ranked_from_extracts(lines, 50).collect()]
    assert ranked == [("AAA", 2 / 3 * 100, 1)]


CASES = [
    ("origin", ex.delay_rate_by_origin_from_extracts_job, ex.DELAY_RATE_BY_ORIGIN_FROM_EXTRACTS_SQL, False),
    ("ranked", ex.delay_rate_ranked_from_extracts_job, ex.DELAY_RATE_RANKED_FROM_EXTRACTS_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, job, sql, ordered):
    assert spark_rows(job(spark, sf001), ordered) == duck_rows(duck(sf001), sql, ordered)
