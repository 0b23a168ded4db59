"""Where jobs keep the files they must write.

Stream checkpoints, per-batch outputs, typed tables and quarantines go to a
fresh sub-folder of the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at storage every executor can reach; a local
session without it gets a folder of its own under the warehouse folder
(``spark.sql.warehouse.dir``), so single-machine runs work unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Whether a query's shuffle files go as soon as it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; a local session without one gets it under its warehouse folder."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at storage shared by all executors"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/quarry-{spark.sparkContext.applicationId}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared folder and read back.

    What follows starts from the files: it neither repeats the work before
    them nor depends on the executors that did it. So Spark's shuffle files of
    that work are removed at once, and a job of many steps holds those of one.
    """
    spark = df.sparkSession
    folder, before = fresh_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(folder)


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Settings for large inputs, applied by the command-line runner where the
# submitter left them unset. Adaptive execution re-plans from real sizes: it
# coalesces small shuffle partitions, splits skewed join partitions, and turns
# joins whose built side proves small into broadcast joins. Streams keep their
# state on the executors' disks instead of in memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Fill in ``SCALE_SETTINGS`` and a shuffle width for the cluster, keeping explicit settings.

    The shuffle starts at four partitions per task slot (at least 200), so that
    a large shuffle is cut into pieces that fit in executor memory; adaptive
    execution coalesces the pieces that turn out small.
    """
    for key, value in SCALE_SETTINGS.items():
        if not _explicit(spark, key):
            spark.conf.set(key, value)
    if not _explicit(spark, "spark.sql.shuffle.partitions"):
        slots = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, 4 * slots)))


def _explicit(spark: SparkSession, key: str) -> bool:
    """Whether ``key`` was given to the application (``spark-submit --conf`` or the builder)."""
    return spark.sparkContext.getConf().contains(key)
