"""Reading the lines of text files, plain or with their line numbers.

``read_lines`` and ``read_body_lines`` scan the files once. ``read_text_files`` also numbers the
lines. A row's place in a file follows from the split it was read from, and
how files are split depends on the cluster at the time of the scan. So the
lines are stored as they were first read, with their splits, and numbered from
that copy. Offsets of the splits come from counts per split, summed within each
file; no file has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored

# Split offsets up to this size are broadcast to the line scan (about 2 million splits).
BROADCAST_OFFSETS_BYTES = 256 * 1024 * 1024
# Control characters that no line of text holds in a row: a whole line is then one field.
NO_SEPARATOR = "\x01\x02\x01"


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Every line of the text files under ``path`` (``value``) with its ``file``, from one scan.

    Line ends (``\\n``, ``\\r\\n`` or ``\\r``) are not part of ``value``.
    """
    return _reader(spark, recursive).text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def _reader(spark: SparkSession, recursive: bool) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True) if recursive else spark.read


def read_text_files(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """The lines as ``read_lines`` gives them, with their 1-based ``line_no`` in the file.

    The lines are stored once in the session's shared folder.
    """
    lines = stored(
        _reader(spark, recursive).text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        ),
        "lines",
    )
    splits = lines.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        splits.select("file", "_split", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")),
        "line_offsets",
    )
    size = offsets.agg(
        (F.count(F.lit(1)) * 32 + F.coalesce(F.sum(F.length("file")), F.lit(0))).alias("bytes")
    ).first()["bytes"]
    if size <= BROADCAST_OFFSETS_BYTES:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, ["file", "_split"]).select(
        "file",
        (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).alias("line_no"),
        "value",
    )


def read_body_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """The lines as ``read_lines`` gives them, without each file's first line (its header), from one scan.

    The files are read as CSV of one column, since that reader drops the header
    where a file begins, in however many splits it is read. It also leaves out
    lines of nothing but white space.
    """
    reader = _reader(spark, recursive).schema("value string").options(header=True, sep=NO_SEPARATOR, quote="", nullValue=NO_SEPARATOR)
    return reader.csv(path).select(F.col("_metadata.file_path").alias("file"), "value")
