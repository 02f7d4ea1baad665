"""Parsed plans that stay written, so that the plan XML of each export file is parsed once.

Exports grow by files.  Each call lists the plan cache's files, parses the
plans of new or changed ones into `<folder>/plans/run_id=<run>`, and then notes
those files in `<folder>/files`.  A call that stops before that note has no
effect.  Rows of files that have gone from the export, or were replaced, are
left out when the table is read.  Plan texts are never shuffled for this.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcheck.functions.showplan import FLAG_ORDER
from fleetcheck.operators import plan_cache
from fleetcheck.sources.sinks import new_run, read_written
from fleetcheck.sources.tables import Telemetry, read_table

_FILE = ["file", "modified"]
_FILES = "file string, modified timestamp, run_id string"
_PLANS = ("instance_id bigint, snapshot_ts timestamp_ntz, plan_handle string, usecounts bigint, file string, "
          f"modified timestamp, indexes string, {', '.join(f'{flag} boolean' for flag in FLAG_ORDER)}, run_id string")


def parsed_plans(t: Telemetry, folder: str, tasks: int | None = None) -> DataFrame:
    """The rows of `plan_cache.parsed_plans` for the export of `t`, parsing only files that `folder` doesn't hold yet."""
    listed = t.files("cached_plans")
    noted = read_written(t.spark, os.path.join(folder, "files"), _FILES)
    new = [r.file for r in listed.join(noted, _FILE, "left_anti").select("file").collect()]
    if new:
        run_id = new_run()
        plans = read_table(t.spark, t.path, "cached_plans", t.fmt).where(F.col("_metadata.file_path").isin(new)).select(
            "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
        plan_cache.parsed_plans(plans, tasks, _FILE).write.parquet(os.path.join(folder, "plans", f"run_id={run_id}"))
        (listed.where(F.col("file").isin(new)).withColumn("run_id", F.lit(run_id))
         .coalesce(1).write.mode("append").parquet(os.path.join(folder, "files")))
    # Two calls at the same time may both have parsed a file.
    current = (read_written(t.spark, os.path.join(folder, "files"), _FILES).join(listed, _FILE, "left_semi")
               .groupBy(*_FILE).agg(F.max("run_id").alias("run_id")))
    rows = read_written(t.spark, os.path.join(folder, "plans"), _PLANS)
    columns = [c for c in StructType.fromDDL(_PLANS).names if c not in (*_FILE, "run_id")]
    return rows.join(current, [*_FILE, "run_id"], "left_semi").select(*columns)
