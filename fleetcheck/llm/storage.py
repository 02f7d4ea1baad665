"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

P = ParamSpec("P")
#: Tables written by each function that is still running and deletes its own; see `settled`.
_written: list[list[str]] = []


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetcheck-")


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. On a cluster
    the setting is required, because a folder of one machine would lose rows.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _local_folder()
    return folder.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """A path for a new table below the shared folder, deleted when the session's JVM ends."""
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(hadoop_path)
    files.deleteOnExit(hadoop_path)
    return path


def keep(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared folder and read it from there.

    Later jobs start from those files, so a lost executor costs no recomputation
    of what lies before them.
    """
    path = new_folder(df.sparkSession)
    df.write.mode("overwrite").parquet(path)
    if _written:
        _written[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by `keys` over all shuffle partitions.

    Spark joins partitions of few bytes, which may yet hold much work.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def settled(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """The function with its result kept, and all tables deleted that were kept on the way."""
    @wraps(function)
    def settle(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        _written.append([])
        try:
            result = function(*args, **kwargs)
            path = new_folder(result.sparkSession)
            result.write.mode("overwrite").parquet(path)
        finally:
            passing = _written.pop()
        spark = result.sparkSession
        for table in passing:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        if _written:
            _written[-1].append(path)
        return spark.read.schema(result.schema).parquet(path)

    return settle
