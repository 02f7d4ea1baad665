"""Result tables on shared storage that hold the current rows of every snapshot.

Each run writes its rows to folders of its own, `<out>/<table>/run_id=<run>`,
by snapshot date, and then lists its snapshots in `<out>/run_log`.  A snapshot's
current rows are those of the last run that lists it, so a rerun replaces
snapshots one by one, also those that have no rows now.  Written files never
change: a run that stops early has no effect, and it is safe to start it again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcheck.sources.schemas import K

_LOG = "instance_id bigint, snapshot_ts timestamp_ntz, run_number bigint, run_id string"


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for `job` under the session's shared checkpoint folder."""
    from fleetcheck.session import ensure_checkpoint_dir
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def new_run() -> str:
    """The id of a new run."""
    return f"run-{uuid.uuid4().hex[:12]}"


def write_rows(rows: DataFrame, out_dir: str, table: str, run_id: str) -> DataFrame:
    """Write a run's rows of `table`, and return them as read from there."""
    path = os.path.join(out_dir, table, f"run_id={run_id}")
    (rows.withColumn("snapshot_date", F.to_date("snapshot_ts"))
     .write.partitionBy("snapshot_date").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_pages(pages: DataFrame, out_dir: str, run_id: str) -> None:
    """Write the column `html` of each snapshot to an `.html` file in a folder of its own.

    Pages must have no line breaks.  Spark's CSV writer is the one that can name
    its files `.html`; with one column and no quotes it writes texts as they are.
    """
    (pages.write.partitionBy(*K).option("extension", "html").option("sep", "\u0001").option("quote", "")
     .option("escapeQuotes", False).csv(os.path.join(out_dir, "pages", f"run_id={run_id}")))


def finish_run(snapshots: DataFrame, out_dir: str, run_id: str) -> None:
    """Make the run's rows the current ones of these snapshots."""
    last = _log(snapshots.sparkSession, out_dir).agg(F.max("run_number")).first()[0] or 0
    (snapshots.select(*K, F.lit(last + 1).cast("bigint").alias("run_number"), F.lit(run_id).alias("run_id"))
     .distinct().write.mode("append").parquet(os.path.join(out_dir, "run_log")))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The written table at `path`; without that folder it is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, os.path.join(out_dir, "run_log"), _LOG)


def current_rows(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The current rows of `table`; a table without any rows is empty."""
    latest = (_log(spark, out_dir).groupBy(*K).agg(F.max(F.struct("run_number", "run_id")).alias("last"))
              .select(*K, "last.run_id"))
    rows = read_written(spark, os.path.join(out_dir, table), f"{schema}, run_id string")
    return rows.join(latest, K + ["run_id"], "left_semi").select(*StructType.fromDDL(schema).names)


def finished_rows(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of `table` from every run that was finished, replaced ones included."""
    finished = _log(spark, out_dir).select("run_id").distinct()
    rows = read_written(spark, os.path.join(out_dir, table), f"{schema}, run_id string")
    return rows.join(finished, "run_id", "left_semi").select(*StructType.fromDDL(schema).names)
