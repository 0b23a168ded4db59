"""Header CSV reading with inferred column types, dropping malformed rows.

``DROPMALFORMED`` decides what is malformed against the columns actually
parsed. With CSV column pruning on, a query that reads fewer columns keeps
rows that a full read would drop, so the row count would depend on the query.
The reader therefore turns that pruning off for the session.

Lines that are already in a table are parsed where they are (``parse_csv_lines``).
Their column types are inferred by one aggregate over the parsed fields, so no
file has to be written or to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import WHOLE_TEXT, parse_decimal, parse_whole

CSV_PRUNING_SETTING = "spark.sql.csv.parser.columnPruning.enabled"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = True,
    schema: T.StructType | None = None,
    recursive: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read CSV files: header line per file, inferred types unless ``schema``, malformed rows dropped.

    Type inference costs one extra pass over the files; give ``schema`` for
    large inputs whose layout is known. ``sampling_ratio`` below 1 infers
    from that share of the rows only, which makes the extra pass cheaper, but
    a rare value the sample missed (text in a column inferred as numbers) then
    makes its row malformed, and the row is dropped; keep 1 when every row
    must survive. ``recursive`` reads every file below ``path`` without
    turning sub-folder names into columns.
    """
    spark.conf.set(CSV_PRUNING_SETTING, "false")
    reader = spark.read.option("header", header).option("mode", "DROPMALFORMED")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    return reader.csv(path)


def parse_csv_lines(lines: DataFrame, columns: Sequence[str], column: str = "value") -> DataFrame:
    """The fields of CSV lines as text, quotes honoured; an empty unquoted field is null.

    Lines with another number of fields and header lines, wherever they stand,
    are left out. A carriage return at the end of a line does not count.
    """
    fields = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "_malformed")])
    line = F.regexp_replace(column, "\r$", "")
    row = F.from_csv(line, fields.simpleString()[7:-1].replace(":", " "), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"})
    parsed = lines.select(row.alias("row")).select("row.*").where(F.col("_malformed").isNull()).drop("_malformed")
    header = reduce(Column.__and__, [F.trim(c).eqNullSafe(F.lit(c)) for c in columns])
    return parsed.where(~header).dropna("all")


# Types a text column may turn out to have, the narrowest first, with how a value is read as one.
_DATED = r"^\s*\d{4}-\d{2}-\d{2}"
READINGS = {
    "int": parse_whole,
    "bigint": lambda c: F.when(F.col(c).rlike(WHOLE_TEXT), F.col(c).try_cast("bigint")),
    "double": parse_decimal,
    "date": lambda c: F.when(F.col(c).rlike(_DATED + r"\s*$"), F.col(c).try_cast("date")),
    "timestamp": lambda c: F.when(F.col(c).rlike(_DATED), F.col(c).try_cast("timestamp")),
    "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), F.col(c).try_cast("boolean")),
}


def infer_types(rows: DataFrame) -> dict[str, str]:
    """For each text column the narrowest type that all its values can be read as, ``string`` if there is none.

    One aggregate over the rows finds them all. A column without a value is text.
    """
    tests = [F.count(F.when(F.col(c).isNotNull() & read(c).isNull(), 1)).alias(f"{c} {kind}")
             for c in rows.columns for kind, read in READINGS.items()]
    found = rows.agg(*[F.count(c).alias(c) for c in rows.columns], *tests).first()
    return {c: next((k for k in READINGS if found[c] and not found[f"{c} {k}"]), "string") for c in rows.columns}


def read_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``parse_csv_lines`` with the column types that ``infer_types`` finds."""
    rows = parse_csv_lines(lines, columns)
    types = infer_types(rows)
    return rows.select(*(F.col(c) if types[c] == "string" else READINGS[types[c]](c).alias(c) for c in columns))
