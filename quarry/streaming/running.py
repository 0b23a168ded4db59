"""File-stream sources, and running totals held in a stream's own state.

A running total is a streaming aggregation without a watermark, so every row
counts however late it arrives. Spark keeps one row per key in the stream's
state store, under its checkpoint, and restores it after a stop. The state is
also where the current result is read from, with Spark's reader for state
stores: the cost of a read depends on the number of keys, not on how long the
stream has been running.

Set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
for state larger than the executors' memory (``quarry.session.SCALE_SETTINGS``
does). A stream keeps the number of state partitions of its first run.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def watch_path(path: str) -> str:
    """A path the file-stream source can watch.

    A folder is watched as is. A single file (``.../name.parquet`` stored as one
    file) is watched through a glob that matches only that name, since the
    stream source lists folders.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    if "." not in last or len(last) < 2:
        return path
    return f"{head}/{last[:-1]}[{last[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the parquet files arriving at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream; by default process what is there, then stop.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; give
    ``{"processingTime": "2 seconds"}`` to keep running on arriving files.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query


def keep_totals(totals: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the streaming aggregation ``totals``; its state under ``checkpoint`` is its result (see ``read_totals``)."""
    return run(totals.writeStream.outputMode("update").format("noop"), checkpoint, trigger)


def read_totals(spark: SparkSession, checkpoint: str, schema: T.StructType) -> DataFrame:
    """The current totals of a stream run by ``keep_totals``: its grouping columns, then its sums and counts.

    ``schema`` names these columns in that order. Before the first batch there
    are none. A batch being processed at the same time does not count yet.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as problem:
        if (problem.getCondition() or "").startswith("STDS_") and not _begun(spark, checkpoint):
            return spark.createDataFrame([], schema)
        raise
    return state.select("key.*", "value.*").toDF(*schema.fieldNames())


def _begun(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the stream has finished a batch."""
    return exists(spark, f"{checkpoint}/commits/0")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
