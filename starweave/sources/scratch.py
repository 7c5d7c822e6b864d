"""Intermediate tables in the folder that driver and executors share.

Long plans and loops cut their lineage by writing a table and reading it back.
The table lies in the session's checkpoint folder (``spark.checkpoint.dir``), so
a lost executor never takes it along.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_saved = threading.local()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``save_and_reload`` writes inside the block when it ends.

    What the block returns must not read them any more.
    """
    outer, _saved.paths = getattr(_saved, "paths", None), []
    try:
        yield
    finally:
        paths, _saved.paths = _saved.paths, outer
        for path in paths:
            remove_folder(spark, path)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse folder is set if there is none."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        current = spark.sparkContext.getCheckpointDir()
    return current


def save_and_reload(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of its own in the shared folder and return it read back.

    Unlike ``checkpoint()`` the copy is compressed, columnar and of known size,
    so later joins are planned from real figures.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/saved-{uuid.uuid4().hex}"
    if getattr(_saved, "paths", None) is not None:
        _saved.paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def splittable(lookup: DataFrame) -> DataFrame:
    """Deal a de-duplicated lookup table out anew, so that a join to it can split hot keys.

    The right side of a join that comes straight from an aggregation on the join
    key is already partitioned by it, and adaptive execution then leaves skewed
    partitions of the left side whole.  After this extra shuffle of the (smaller)
    lookup both sides are shuffled for the join itself, and hot partitions are split.
    """
    return lookup.hint("rebalance")
