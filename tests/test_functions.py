from pyspark.sql import functions as F

from quarry.functions import jvm_split, jvm_tokens, jvm_trim, normalize_name, parse_decimal, parse_whole, utf16_length


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_tokens_follow_jvm_split(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb ": ["a\tb"],
        "a\t": ["a\t"],
    }
    df = one_col(spark, list(cases)).select("s", jvm_tokens("s").alias("t"))
    got = {r["s"]: list(r["t"]) for r in df.collect()}
    assert got == cases


def test_split_drops_trailing_empty_fields(spark):
    cases = {"a,b,,": ["a", "b"], "a,,b": ["a", "", "b"], "": [""], ",,,": [], ",a": ["", "a"]}
    df = one_col(spark, list(cases)).select("s", jvm_split("s", ",").alias("t"))
    assert {r["s"]: list(r["t"]) for r in df.collect()} == cases


def test_utf16_length_counts_surrogate_pairs(spark):
    df = one_col(spark, ["a\U0001F600b", "", "abc", "é"]).select("s", utf16_length("s").alias("n"))
    assert {r["s"]: r["n"] for r in df.collect()} == {"a\U0001F600b": 4, "": 0, "abc": 3, "é": 1}


def test_jvm_trim_strips_controls_and_tabs_only(spark):
    df = one_col(spark, [" \t Ana\x01 ", " Ana", "Ana"]).select("s", jvm_trim("s").alias("t"))
    assert {r["s"]: r["t"] for r in df.collect()} == {" \t Ana\x01 ": "Ana", " Ana": " Ana", "Ana": "Ana"}


def test_parse_decimal_and_whole(spark):
    values = [" 12 ", "\t5", "-3.5", ".5", "1e3", "NA", "1O", "?", "--", "12.5.1", "", " ", "1d", "NaN",
              "Infinity", "99999999999", None]
    df = one_col(spark, values).select("s", parse_decimal("s").alias("d"), parse_whole("s").alias("i"))
    got = {r["s"]: (r["d"], r["i"]) for r in df.collect()}
    assert got[" 12 "] == (12.0, 12)
    assert got["\t5"] == (5.0, 5)
    assert got["-3.5"] == (-3.5, None)
    assert got[".5"] == (0.5, None)
    assert got["1e3"] == (1000.0, None)
    for bad in ["NA", "1O", "?", "--", "12.5.1", "", " ", "1d", "NaN", "Infinity", None]:
        assert got[bad] == (None, None), bad
    assert got["99999999999"] == (99999999999.0, None)


def test_normalize_name(spark):
    df = one_col(spark, ["  ana\t", "ANA", "Ana "]).select(normalize_name("s").alias("n"))
    assert {r["n"] for r in df.collect()} == {"ANA"}


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["a b"]).select(
        jvm_tokens("s"), jvm_split("s"), utf16_length("s"), jvm_trim("s"), parse_decimal("s"), F.lit(1)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
