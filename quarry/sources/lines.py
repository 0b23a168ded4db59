"""Loaders that turn raw text lines into typed rows, setting aside lines that do not fit.

A raw line table has ``file``, ``line_no`` and ``value``. Each loader parses
every line with column expressions and yields a :class:`LineLoad`: the rows
that fit, and the rejected lines with their file, line number and the reason.

Writing a load is one pass over the input: fitting rows and rejected lines go
to one output partitioned by ``outcome``, so the raw lines are scanned once
and the quarantine costs no second job. Skipped lines (headers, blank lines)
are neither rows nor rejections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import DECIMAL_TEXT, WHOLE_TEXT
from quarry.functions.text import jvm_split, jvm_trim, split_all, strip_one_cr
from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_HEADER, FLIGHT_SCHEMA

LOADED = "loaded"
QUARANTINED = "quarantined"

# Contact export fields, in line order.
CONTACT_COLUMNS = [
    "firstName", "lastName", "companyName", "address", "city", "county", "postal",
    "phone1", "phone2", "email", "web",
]

# Menu columns are named by their 1-based field position; 1 to 3 are text, 4 to 24 numbers.
MENU_TEXT_COLUMNS = ["1", "2", "3"]
MENU_NUMBER_COLUMNS = [str(i) for i in range(4, 25)]


@dataclass
class LineLoad:
    """A parsed line table: ``file``, ``line_no``, ``value``, ``problem`` and the row columns.

    ``problem`` is null for lines that became rows and says why otherwise.
    """

    parsed: DataFrame
    columns: list[str]

    @property
    def schema(self) -> T.StructType:
        """The row columns with their types."""
        return T.StructType([f for f in self.parsed.schema.fields if f.name in self.columns])

    def rows(self) -> DataFrame:
        """The loaded rows: file, line_no and the row columns."""
        return self.parsed.where(F.col("problem").isNull()).select(
            "file", "line_no", *[F.col(f"`{c}`") for c in self.columns]
        )

    def rejected(self) -> DataFrame:
        """The quarantined lines: file, line_no, the raw value and the reason."""
        return self.parsed.where(F.col("problem").isNotNull()).select(
            "file", "line_no", "value", "problem"
        )

    def write(self, out: str) -> None:
        """Write rows and rejected lines in one pass, partitioned by ``outcome``.

        Row columns are null on rejected lines and the raw value is null on
        loaded rows, so each side stores only its own data.
        """
        ok = F.col("problem").isNull()
        self.parsed.select(
            F.when(ok, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
            "file",
            "line_no",
            *[F.when(ok, F.col(f"`{c}`")).alias(c) for c in self.columns],
            F.when(~ok, F.col("value")).alias("value"),
            "problem",
        ).write.mode("errorifexists").partitionBy("outcome").parquet(out)


def _written(columns: T.StructType | list[str]) -> T.StructType:
    """What ``LineLoad.write`` stores; given, not read from the files, so that a load without any line can be read."""
    fields = columns.fields if isinstance(columns, T.StructType) else [T.StructField(c, T.StringType()) for c in columns]
    own = T.StructType.fromDDL("file string, line_no bigint, value string, problem string, outcome string").fields
    return T.StructType([*own[:2], *fields, *own[2:]])


def read_loaded(spark: SparkSession, out: str, columns: T.StructType | list[str]) -> DataFrame:
    """The rows of a written load; the ``outcome`` filter prunes to one partition.

    ``columns`` is the load's schema, or a list of names if all are text.
    """
    schema = _written(columns)
    return (
        spark.read.schema(schema).parquet(out)
        .where(F.col("outcome") == LOADED)
        .select("file", "line_no", *[F.col(f"`{c}`") for c in schema.names[2:-3]])
    )


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines of a written load."""
    return (
        spark.read.schema(_written([])).parquet(out)
        .where(F.col("outcome") == QUARANTINED)
        .select("file", "line_no", "value", "problem")
    )


# Type names of a declared ``name:type,name:type`` schema and the column type each
# gives; names are case-sensitive and any other name is text.
TYPE_NAMES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "byte": T.ByteType(),
    "string": T.StringType(),
    "date": T.TimestampType(),
    "timestamp": T.StringType(),
    "uuid": T.StringType(),
    "decimal": T.DoubleType(),
    "boolean": T.BooleanType(),
    "counter": T.IntegerType(),
    "bigint": T.IntegerType(),
    "text": T.StringType(),
    "ascii": T.StringType(),
    "varchar": T.StringType(),
    "varint": T.IntegerType(),
}

_WHOLE_TYPES = (T.ByteType, T.IntegerType, T.LongType)
_DECIMAL_TYPES = (T.FloatType, T.DoubleType)


def declared_schema(spec: str) -> T.StructType:
    """A schema from ``name:type,name:type`` text; every field is nullable.

    Type names follow ``TYPE_NAMES``; a name not listed there is text.
    """
    fields = []
    for part in spec.split(","):
        name, _, type_name = part.partition(":")
        fields.append(T.StructField(name.strip(), TYPE_NAMES.get(type_name.strip(), T.StringType()), True))
    return T.StructType(fields)


def _typed_field(text: Column, dtype: T.DataType, int_na: int | None) -> tuple[Column, Column]:
    """The field converted to ``dtype`` and whether the text was readable as that type."""
    if isinstance(dtype, _WHOLE_TYPES):
        value = F.when(text.rlike(WHOLE_TEXT), text.try_cast(dtype))
        if int_na is not None:
            value = F.when(text == "NA", F.lit(int_na).cast(dtype)).otherwise(value)
        return value, value.isNotNull()
    if isinstance(dtype, _DECIMAL_TYPES):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
        return value, value.isNotNull()
    if isinstance(dtype, T.BooleanType):
        word = F.lower(F.trim(text))
        value = F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
        return value, value.isNotNull()
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        value = F.trim(text).try_cast(dtype)
        return value, value.isNotNull()
    return text.cast(dtype), F.lit(True)


def load_typed(lines: DataFrame, schema: T.StructType | str, int_na: int | None = None,
               sep: str = ",", text: Column | str = "value") -> LineLoad:
    """Lines split on every ``sep`` into rows of a declared schema, by field position.

    Quotes carry no meaning and empty fields count, trailing ones included. A
    line must have exactly one field per schema field, and each field must
    read as its type: whole numbers within the type's range, decimal numbers,
    ``true``/``false``, or a timestamp, with white space around them allowed.
    Text fields are kept as they are. With ``int_na``, an integer field holding
    ``NA`` takes that value instead. Lines that do not fit are rejected with
    the reason. ``text`` is what gets split (the raw ``value`` by default, or a
    cleaned form of it); rejected lines keep the raw ``value``. Headers and
    blank lines are the caller's to remove first.
    """
    if isinstance(schema, str):
        schema = declared_schema(schema)
    names = [f.name for f in schema.fields]
    # Exploding an array of one keeps the optimizer from copying the split into every use of a field.
    body = lines.select("*", F.explode(F.array(split_all(text, sep))).alias("_f"))
    n = F.size("_f")
    converted = [_typed_field(F.get(F.col("_f"), i), f.dataType, int_na) for i, f in enumerate(schema.fields)]
    problem = F.when(n != len(names), F.format_string(f"expected {len(names)} fields, found %d", n))
    for (_, ok), name in zip(converted, names):
        problem = problem.when(~ok, F.lit(f"field {name} does not read as its type"))
    parsed = body.select(
        "file", "line_no", "value", problem.alias("problem"),
        *[value.alias(name) for (value, _), name in zip(converted, names)],
    )
    return LineLoad(parsed, names)


def _extract_lines(lines: DataFrame) -> DataFrame:
    """Flight extract lines without one trailing carriage return, blank lines and headers."""
    text = strip_one_cr(F.col("value"))
    return lines.select("file", "line_no", "value", text.alias("_text")).where(
        (F.col("_text") != "") & (F.col("_text") != FLIGHT_HEADER)
    )


def load_flight_lines(lines: DataFrame) -> LineLoad:
    """Flight extract lines into the declared 29-column all-text layout.

    Every file's header is skipped wherever it appears (files may be glued
    together). Fields are split on every comma, quotes carry no meaning and
    empty fields count, trailing ones included; a line must have exactly 29.
    """
    return load_typed(_extract_lines(lines), FLIGHT_SCHEMA, text="_text")


# Zero-based positions of the departure delay, origin and cancellation fields.
PICKED_FIELDS = {"DepDelay": 15, "Origin": 16, "Cancelled": 21}


def pick_flight_fields(lines: DataFrame) -> LineLoad:
    """Departure delay, origin and cancellation taken by position from extract lines.

    Lines with fewer than 22 fields are rejected; longer lines are fine.
    """
    body = _extract_lines(lines).withColumn("_f", split_all("_text", ","))
    need = max(PICKED_FIELDS.values()) + 1
    n = F.size("_f")
    problem = F.when(n < need, F.format_string("expected at least %d fields, found %d", F.lit(need), n))
    parsed = body.select(
        "file",
        "line_no",
        "value",
        problem.alias("problem"),
        *[F.get(F.col("_f"), i).alias(name) for name, i in PICKED_FIELDS.items()],
    )
    return LineLoad(parsed, list(PICKED_FIELDS))


# Menu columns are named by their 1-based field position: 1 to 3 are text, 4 to 24 numbers.
MENU_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in MENU_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType(), True) for c in MENU_NUMBER_COLUMNS]
)


def load_menu_lines(lines: DataFrame) -> LineLoad:
    """Menu CSV lines into 3 text and 21 numeric columns named by field position.

    Line 1 of each file (the header) and empty lines are skipped. Each comma
    followed by a space is first replaced by a hyphen and a space, so that
    prose commas inside names do not split fields; then the line is split on
    every comma and must have exactly 24 fields whose fields 4 to 24 all read
    as decimal numbers.
    """
    body = lines.where((F.col("line_no") != 1) & (F.col("value") != ""))
    return load_typed(body, MENU_SCHEMA, text=F.replace(F.col("value"), F.lit(", "), F.lit("- ")))


def load_drinks_lines(lines: DataFrame) -> LineLoad:
    """Drinks CSV lines into five text fields named by position, unchanged.

    Line 1 of each file (the header), lines that are empty without a trailing
    carriage return, and quotes' meaning are all left out.
    """
    body = lines.where(F.col("line_no") != 1).withColumn("_text", strip_one_cr(F.col("value"))).where("_text != ''")
    schema = T.StructType([T.StructField(str(i), T.StringType()) for i in range(1, 6)])
    return load_typed(body, schema, text="_text")


def load_contacts(lines: DataFrame) -> LineLoad:
    """Contact export lines into eleven trimmed text fields.

    Lines split on every comma with trailing empty fields dropped, as
    ``String.split`` does; lines with fewer than 11 fields (blank lines
    included) are rejected, extra fields ignored. Each field loses every
    character at or below U+0020 at both ends.
    """
    body = lines.withColumn("_f", jvm_split("value", ","))
    n = F.size("_f")
    problem = F.when(n < 11, F.format_string("expected at least 11 fields, found %d", n))
    parsed = body.select(
        "file",
        "line_no",
        "value",
        problem.alias("problem"),
        *[jvm_trim(F.get(F.col("_f"), i)).alias(c) for i, c in enumerate(CONTACT_COLUMNS)],
    )
    return LineLoad(parsed, list(CONTACT_COLUMNS))


def _points(label: Column, features: Column, precheck: Column | None) -> tuple:
    readable = F.coalesce(
        label.rlike(DECIMAL_TEXT) & F.forall(features, lambda x: x.rlike(DECIMAL_TEXT)),
        F.lit(False),
    )
    problem = F.when(~readable, F.lit("label or feature is not a number"))
    if precheck is not None:
        problem = F.when(precheck, F.lit("no comma between label and features")).otherwise(problem)
    return (
        problem.alias("problem"),
        label.try_cast("double").alias("label"),
        F.transform(features, lambda x: x.try_cast("double")).alias("features"),
    )


def load_svm_points(lines: DataFrame, max_features: int | None = None) -> LineLoad:
    """``label f1 f2 ...`` lines into a label and a feature array.

    Tokens split at every single space with trailing empty tokens dropped; a
    doubled space leaves an empty token, which does not read as a number and
    rejects the line. ``max_features`` keeps only the first features (1 gives
    the one-feature form); only kept tokens must read.
    """
    body = lines.where(F.col("value") != "").withColumn("_t", jvm_split("value", " "))
    label = F.get(F.col("_t"), 0)
    count = F.greatest(F.size("_t") - 1, F.lit(0))
    if max_features is not None:
        count = F.least(count, F.lit(max_features))
    features = F.slice(F.col("_t"), 2, count)
    parsed = body.select("file", "line_no", "value", *_points(label, features, None))
    return LineLoad(parsed, ["label", "features"])


def load_regression_points(lines: DataFrame) -> LineLoad:
    """``label,f1 f2 ...`` lines into a label and a feature array.

    The label is the text before the first comma; the rest splits at every
    single space with trailing empty tokens dropped.
    """
    value = F.col("value")
    comma = F.instr(value, ",")
    rest = F.substring(value, comma + 1, 1 << 30)
    body = lines.where(value != "").select(
        "file",
        "line_no",
        "value",
        (comma == 0).alias("_no_comma"),
        F.substring_index(value, ",", 1).alias("_label"),
        jvm_split(rest, " ").alias("_t"),
    )
    parsed = body.select(
        "file",
        "line_no",
        "value",
        *_points(F.col("_label"), F.col("_t"), F.col("_no_comma")),
    )
    return LineLoad(parsed, ["label", "features"])
