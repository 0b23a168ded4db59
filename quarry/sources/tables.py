"""Declared schemas of the inputs, and readers for tables stored as parquet.

A table ``name`` lives at ``<folder>/<name>.parquet``. Readers declare the
schema instead of inferring it, so a scan reads only the named columns and
never runs an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import table_path

# The 29 columns of the flight on-time file, in file order.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The header line of a flight extract: the column names joined by commas.
FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# Every flight column is declared as nullable text; numbers are parsed where used.
FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS])

# A raw text table: the source file, the 1-based line number within it, and the line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("firstName", T.StringType(), True),
        T.StructField("lastName", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

BABY_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Name", T.StringType(), True),
        T.StructField("County", T.StringType(), True),
        T.StructField("Sex", T.StringType(), True),
        T.StructField("Count", T.IntegerType(), True),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "baby_names": BABY_NAMES_SCHEMA,
    "posts": POSTS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when there is one."""
    reader = spark.read
    schema = SCHEMAS.get(name, LINES_SCHEMA if name.endswith("_lines") else None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flight table with its declared 29-column all-text schema."""
    return read_table(spark, folder, "flights")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name to a record type: select each field by name and cast it.

    A missing column fails analysis, as binding a record type would.
    """
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
