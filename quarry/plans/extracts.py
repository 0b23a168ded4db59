"""Delay rates straight from raw flight extract lines.

The delay-rate jobs were first written against the monthly extract files
themselves, not a loaded table. These jobs keep that flow in one plan: lines
are parsed with the loaders' rules (every file's header dropped, comma split)
and the rates computed from the parsed rows, so no intermediate table is
written and only the fields a rate needs are ever split out.

* ``delay_rate_by_origin_from_extracts``: lines of exactly 29 fields, bound
  to the declared all-text layout, then the per-origin rate.
* ``delay_rate_ranked_from_extracts``: ``DepDelay``, ``Origin`` and
  ``Cancelled`` taken by position (fields 15, 16 and 21) from every line with
  at least 22 fields, then the ranked rate with its origin count.
* ``delay_rate_arrived_from_csv``: lines read as header CSV (quotes honoured,
  every header dropped, malformed rows dropped), then the rate among flights
  with an arrival delay. As CSV reads it, an empty unquoted field is null.

Lines that do not fit are skipped here; the load jobs keep them in a
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import flights as fl
from quarry.plans.loads import LOAD_FLIGHT_LINES_DECLARED_SQL, PICK_FLIGHT_FIELDS_SQL
from quarry.sources import lines as L
from quarry.sources.csv import parse_csv_lines, read_csv_lines
from quarry.sources.tables import FLIGHT_COLUMNS, read_table


def delay_rate_by_origin_from_extracts(lines: DataFrame, threshold: float = 50) -> DataFrame:
    """Per-origin late-departure percentage above ``threshold`` from 29-field extract lines."""
    return fl.delay_rate_by_origin(L.load_flight_lines(lines).rows(), threshold)


def delay_rate_ranked_from_extracts(lines: DataFrame, threshold: float = 70) -> DataFrame:
    """Ranked per-origin rate, unparsable delays on time, from fields picked by position."""
    return fl.delay_rate_ranked(L.pick_flight_fields(lines).rows(), threshold)


def delay_rate_arrived_from_csv(lines: DataFrame, threshold: float = 50) -> DataFrame:
    """Per-origin rate among flights with an arrival delay, from extract lines read as CSV."""
    return fl.delay_rate_arrived(parse_csv_lines(lines, FLIGHT_COLUMNS), threshold)


def delay_rate_arrived_from_csv_job(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return delay_rate_arrived_from_csv(read_table(spark, folder, "flight_lines"), threshold)


def flight_csv_inferred_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flight extracts read as header CSV, each column with the type its values have."""
    return read_csv_lines(read_table(spark, folder, "flight_lines"), FLIGHT_COLUMNS)


def delay_rate_by_origin_from_extracts_job(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return delay_rate_by_origin_from_extracts(read_table(spark, folder, "flight_lines"), threshold)


def delay_rate_ranked_from_extracts_job(spark: SparkSession, folder: str, threshold: float = 70) -> DataFrame:
    return delay_rate_ranked_from_extracts(read_table(spark, folder, "flight_lines"), threshold)


# ---------------------------------------------------------------- result SQL


def _over_parsed(parsed_sql: str, rate_sql: str) -> str:
    """``rate_sql`` with its ``flights`` table defined as the parsed lines of ``parsed_sql``."""
    rate_sql = rate_sql.strip()
    if rate_sql.upper().startswith("WITH "):
        return f"WITH flights AS ({parsed_sql}),\n{rate_sql[5:]}"
    return f"WITH flights AS ({parsed_sql})\n{rate_sql}"


DELAY_RATE_BY_ORIGIN_FROM_EXTRACTS_SQL = _over_parsed(LOAD_FLIGHT_LINES_DECLARED_SQL, fl.DELAY_RATE_BY_ORIGIN_SQL)

DELAY_RATE_RANKED_FROM_EXTRACTS_SQL = _over_parsed(PICK_FLIGHT_FIELDS_SQL, fl.DELAY_RATE_RANKED_SQL)
