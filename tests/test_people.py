import json

import pytest

from quarry.plans import menu, people as pp
from quarry.sources.tables import BABY_NAMES_SCHEMA, LINES_SCHEMA, PEOPLE_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows


def test_average_age_known_answer(spark):
    ages = [24, 23, 22, 23, 23, 22, 25, None]
    df = spark.createDataFrame([("n", "l", "c", a) for a in ages], PEOPLE_SCHEMA)
    r = pp.average_age(df).first()
    assert r["average_age"] == pytest.approx(162 / 7) and r["average_age_text"] == "23.14"
    none = pp.average_age(spark.createDataFrame([("n", "l", "c", None)], PEOPLE_SCHEMA)).first()
    assert tuple(none) == (None, None)


def test_joins_keep_unmatched_sides(spark):
    # Names and counts made up for the test.
    contacts = spark.createDataFrame(
        [(" abe",), ("Abe",), ("abby",), ("apple",), ("",)], "firstName string"
    )
    babies = spark.createDataFrame(
        [(2010, "APPLE ", "c", "F", 3), (2011, "apple", "c", "F", None), (2010, "BEATTY", "c", "M", 5),
         (2010, "ABE", "c", "M", None)],
        BABY_NAMES_SCHEMA,
    )

    def got(how):
        return sorted(tuple(r) for r in pp.contact_names_join(contacts, babies, how).collect())

    assert got("inner") == [("ABE", 2, None), ("APPLE", 1, 3)]
    assert got("left") == [("ABBY", 1, None), ("ABE", 2, None), ("APPLE", 1, 3)]
    assert got("right") == [("ABE", 2, None), ("APPLE", 1, 3), ("BEATTY", None, 5)]


def test_unions(spark):
    ppl = spark.createDataFrame([("Ana", None, None, None), (" Ana", None, None, None)], PEOPLE_SCHEMA)
    contacts = spark.createDataFrame([("Ana",)], "firstName string")
    assert pp.first_names_union_all(ppl, contacts).count() == 3
    assert sorted(r[0] for r in pp.first_names_union_distinct(ppl, contacts).collect()) == [" Ana", "Ana"]


def test_most_common_ties_by_name(spark):
    df = spark.createDataFrame([(2010, n, "c", "F", 5) for n in ["b", "a", "b", "a", "c"]], BABY_NAMES_SCHEMA)
    assert tuple(pp.most_common_baby_name(df).first()) == ("a", 2)
    assert pp.most_common_baby_name(spark.createDataFrame([], BABY_NAMES_SCHEMA)).count() == 0


def test_json_export_round_trip(spark, scratch):
    rows = [(2010, "Zoë", None, "F", 5), (2011, 'a"b', "c", "M", None)]
    df = spark.createDataFrame(rows, BABY_NAMES_SCHEMA)
    pp.write_json_lines(df, scratch + "/json")
    parsed = [json.loads(r["value"]) for r in spark.read.text(scratch + "/json").collect()]
    expected = [{k: v for k, v in zip(pp.BABY_NAME_COLUMNS, r) if v is not None} for r in rows]
    assert sorted(parsed, key=str) == sorted(expected, key=str)
    assert all(list(p) == [k for k in pp.BABY_NAME_COLUMNS if k in p] for p in parsed)
    with pytest.raises(Exception):
        pp.write_json_lines(df, scratch + "/json")


def test_contact_first_names_by_sql(spark):
    contacts = spark.createDataFrame([("Ana",), ("",)], "firstName string")
    assert sorted(r["name"] for r in pp.contact_first_names(spark, contacts).collect()) == ["Name: ", "Name: Ana"]


def test_menu_leaders_keep_ties(spark):
    nums = ",".join(["1"] * 20)
    values = ["header", f"A,x,1,10,{nums}", f"A,y,1,10,{nums}", f"A,z,1,4,{nums}", f"A,y,1,10,{nums}", f"B,w,1,3,{nums}"]
    lines = spark.createDataFrame([("m", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)
    got = sorted(tuple(r) for r in menu.category_leaders(menu.menu_items(lines)).collect())
    assert got == [("A", "x", 10.0, 8.5), ("A", "y", 10.0, 8.5), ("A", "y", 10.0, 8.5), ("B", "w", 3.0, 3.0)]


SQL_CASES = [
    ("people_average_age", pp.people_average_age_job, pp.PEOPLE_AVERAGE_AGE_SQL),
    ("contact_first_names", pp.contact_first_names_job, pp.CONTACT_FIRST_NAMES_SQL),
    ("first_names_union_all", pp.first_names_union_all_job, pp.FIRST_NAMES_UNION_ALL_SQL),
    ("first_names_union_distinct", pp.first_names_union_distinct_job, pp.FIRST_NAMES_UNION_DISTINCT_SQL),
    ("contact_names_inner_join", pp.contact_names_inner_join_job, pp.CONTACT_NAMES_INNER_JOIN_SQL),
    ("contact_names_left_join", pp.contact_names_left_join_job, pp.CONTACT_NAMES_LEFT_JOIN_SQL),
    ("contact_names_right_join", pp.contact_names_right_join_job, pp.CONTACT_NAMES_RIGHT_JOIN_SQL),
    ("baby_name_frequencies", pp.baby_name_frequencies_job, pp.BABY_NAME_FREQUENCIES_SQL),
    ("most_common_baby_name", pp.most_common_baby_name_job, pp.MOST_COMMON_BABY_NAME_SQL),
    ("baby_name_totals", pp.baby_name_totals_job, pp.BABY_NAME_TOTALS_SQL),
    ("menu_category_leaders", menu.menu_category_leaders_job, menu.MENU_CATEGORY_LEADERS_SQL),
    ("menu_category_max_mean", menu.menu_category_max_mean_job, menu.MENU_CATEGORY_MAX_MEAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_result_sql(spark, sf001, name, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck(sf001), sql)


def test_export_job_matches_table(spark, sf001):
    out = pp.export_baby_names_json_job(spark, sf001)
    parsed = sorted(json.dumps(json.loads(r["json"]), sort_keys=True) for r in out.collect())
    src = spark.read.parquet(sf001 + "/baby_names.parquet").collect()
    expected = sorted(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in src)
    assert parsed == expected
