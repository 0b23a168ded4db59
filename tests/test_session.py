"""What a stored step leaves on the executors' disks."""

import os
import tempfile
import time
from pathlib import Path

from quarry.session import SHUFFLE_CLEANUP_SETTING, stored


def shuffle_files(spark):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {f for folder in root.split(",") for f in Path(folder).glob("blockmgr-*/*/shuffle_*.data")}


def test_stored_step_leaves_no_shuffle_files(spark, scratch):
    rows, setting = spark.range(20000).repartition(4, "id"), spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    before = shuffle_files(spark)
    rows.write.parquet(f"{scratch}/plain")
    plain = shuffle_files(spark)
    assert plain - before
    assert stored(rows, "rows").count() == 20000
    deadline = time.monotonic() + 10
    while (left := {f for f in shuffle_files(spark) - plain if f.stat().st_size > 10000}) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == setting
