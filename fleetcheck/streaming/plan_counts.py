"""Plan-pattern counts kept current while plan-cache exports stream in.

Each arriving row is parsed once; a streaming de-duplication on
(snapshot, plan_handle) keeps copies and re-sent rows from counting twice,
and a streaming aggregation per snapshot emits updated counts.  There is no
watermark: plan rows may arrive days after their snapshot and must still be
counted, so the de-duplication state keeps every plan key seen.  That state
grows with the plan cache, so it lives in Spark's RocksDB state store (on
executor disk, checkpointed with the stream) unless the session names
another provider.  State is split by `spark.sql.shuffle.partitions` as set
when the stream first starts and keeps that split across restarts, so set
it for the expected volume before the first start.  Updated counts are
written as each snapshot's current row; replaying a micro-batch after a
restart replaces that row, so results never double.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcheck.functions.showplan import PLAN_PATTERNS
from fleetcheck.operators.plan_cache import plan_flags_per_row
from fleetcheck.sources import schemas
from fleetcheck.sources.sinks import current_rows, finish_run, new_run, write_rows

K = schemas.K
CHECKS = list(PLAN_PATTERNS)


def plan_count_stream(plans: DataFrame) -> DataFrame:
    """Streaming per-snapshot counts of the eighteen plan patterns."""
    flags = plan_flags_per_row(plans).dropDuplicates(K + ["plan_handle"])
    return flags.groupBy(*K).agg(*[F.count_if(F.col("user_object") & F.col(c)).alias(c)
                                   for c in CHECKS])


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    if spark.conf.get(STATE_PROVIDER, "unset") == "unset":
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def start_plan_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files: int | None = None):
    """Start the stream: parquet plan-cache files under `source_dir` -> counts at `table_dir`."""
    use_disk_state(spark)
    reader = spark.readStream.schema(schemas.schema("cached_plans"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    counts = plan_count_stream(reader.parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        run_id = new_run()
        finish_run(write_rows(batch, table_dir, "plan_counts", run_id), table_dir, run_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def plan_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts table as (K, check_key, plan_count) rows with plan_count > 0."""
    columns = ", ".join(f"{c} bigint" for c in CHECKS)
    wide = current_rows(spark, table_dir, "plan_counts", f"instance_id bigint, snapshot_ts timestamp_ntz, {columns}")
    pairs = F.array(*[F.struct(F.lit(c).alias("check_key"), F.col(c).cast("bigint").alias("plan_count"))
                      for c in CHECKS])
    return (wide.select(*K, F.inline(pairs)).filter(F.col("plan_count") > 0))
