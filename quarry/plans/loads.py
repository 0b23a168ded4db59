"""Ingestion jobs: raw line tables into typed tables, with a quarantine.

Each job parses the lines, writes rows and rejected lines in one pass to a
fresh folder (``<out>/outcome=loaded`` and ``<out>/outcome=quarantined``) and
returns the loaded rows read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.numbers import DECIMAL_TEXT
from quarry.plans.sqltext import WS_SQL
from quarry.session import fresh_folder
from quarry.sources import lines as L
from quarry.sources.tables import read_table


def _run(spark: SparkSession, load: L.LineLoad, name: str, out: str | None) -> DataFrame:
    out = out or fresh_folder(spark, name)
    load.write(out)
    return L.read_loaded(spark, out, load.schema)


def load_flight_lines_declared_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flight extract lines into the 29-column all-text table; wrong field counts quarantined."""
    return _run(spark, L.load_flight_lines(read_table(spark, folder, "flight_lines")), "flights_loaded", out)


def pick_flight_fields_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """DepDelay, Origin and Cancelled by position; short lines quarantined."""
    return _run(spark, L.pick_flight_fields(read_table(spark, folder, "flight_lines")), "flight_fields", out)


def load_menu_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Menu lines into typed rows; lines that do not fit quarantined."""
    return _run(spark, L.load_menu_lines(read_table(spark, folder, "menu_lines")), "menu_loaded", out)


def load_drinks_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drinks lines into five text columns; wrong field counts quarantined."""
    return _run(spark, L.load_drinks_lines(read_table(spark, folder, "drinks_lines")), "drinks_loaded", out)


def load_contacts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Contact lines into trimmed fields, registered as the ``contacts`` view for SQL."""
    contacts = _run(spark, L.load_contacts(read_table(spark, folder, "contact_lines")), "contacts_loaded", out)
    contacts.createOrReplaceTempView("contacts")
    return contacts


def load_svm_points_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Space-separated labelled points; unreadable lines quarantined."""
    return _run(spark, L.load_svm_points(read_table(spark, folder, "svm_lines")), "svm_points", out)


def load_regression_points_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``label,features`` points; unreadable lines quarantined."""
    return _run(
        spark, L.load_regression_points(read_table(spark, folder, "regression_lines")), "regression_points", out
    )


# ---------------------------------------------------------------- result SQL

_FLIGHT_FIELDS = ",\n       ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(L.FLIGHT_COLUMNS))

_EXTRACT_LINES = f"""
WITH l AS (SELECT file, line_no, regexp_replace(value, '\\r$', '') AS t FROM flight_lines),
b AS (SELECT file, line_no, string_split(t, ',') AS f FROM l
      WHERE t <> '' AND t <> '{L.FLIGHT_HEADER}')
"""

LOAD_FLIGHT_LINES_DECLARED_SQL = _EXTRACT_LINES + f"""
SELECT file, line_no,
       {_FLIGHT_FIELDS}
FROM b WHERE len(f) = 29
"""

PICK_FLIGHT_FIELDS_SQL = _EXTRACT_LINES + """
SELECT file, line_no, f[16] AS DepDelay, f[17] AS Origin, f[22] AS Cancelled FROM b WHERE len(f) >= 22
"""

_NUMBER = f"regexp_matches(x, '{DECIMAL_TEXT}')"
_MENU_NUMBERS = ",\n       ".join(
    f"TRY_CAST(trim(f[{i}], {WS_SQL}) AS DOUBLE) AS \"{i}\"" for i in range(4, 25)
)

MENU_ROWS_SQL = f"""
WITH b AS (SELECT file, line_no, string_split(replace(value, ', ', '- '), ',') AS f
           FROM menu_lines WHERE line_no <> 1 AND value <> ''),
menu AS (
SELECT file, line_no, f[1] AS "1", f[2] AS "2", f[3] AS "3",
       {_MENU_NUMBERS}
FROM b WHERE len(f) = 24 AND list_bool_and(list_transform(f[4:24], lambda x: {_NUMBER})))
"""

LOAD_MENU_LINES_SQL = MENU_ROWS_SQL + "SELECT * FROM menu"

_CONTACT_FIELDS = ",\n       ".join(
    f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {c}"
    for i, c in enumerate(L.CONTACT_COLUMNS)
)

LOAD_CONTACTS_SQL = f"""
WITH b AS (
  SELECT file, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM contact_lines)
SELECT file, line_no,
       {_CONTACT_FIELDS}
FROM b WHERE len(f) >= 11
"""


def _space_tokens(col: str) -> str:
    stripped = f"regexp_replace({col}, ' +$', '')"
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, ' ') END)"
    )


_POINTS = f"""
SELECT file, line_no, TRY_CAST(trim(lbl, {WS_SQL}) AS DOUBLE) AS label,
       list_transform(feats, lambda x: TRY_CAST(trim(x, {WS_SQL}) AS DOUBLE)) AS features
FROM p
WHERE lbl IS NOT NULL AND regexp_matches(lbl, '{DECIMAL_TEXT}')
  AND list_bool_and(list_transform(feats, lambda x: {_NUMBER}) || [true])
"""

LOAD_SVM_POINTS_SQL = f"""
WITH t AS (SELECT file, line_no, {_space_tokens("value")} AS t FROM svm_lines WHERE value <> ''),
p AS (SELECT file, line_no, t[1] AS lbl, t[2:] AS feats FROM t)
""" + _POINTS

LOAD_SVM_FIRST_FEATURE_SQL = f"""
WITH t AS (SELECT file, line_no, {_space_tokens("value")} AS t FROM svm_lines WHERE value <> ''),
p AS (SELECT file, line_no, t[1] AS lbl, t[2:2] AS feats FROM t)
""" + _POINTS

LOAD_REGRESSION_POINTS_SQL = f"""
WITH c AS (SELECT file, line_no, value, instr(value, ',') AS k FROM regression_lines
           WHERE value <> '' AND instr(value, ',') > 0),
p AS (SELECT file, line_no, substr(value, 1, k - 1) AS lbl,
             {_space_tokens("substr(value, k + 1)")} AS feats FROM c)
""" + _POINTS
