"""Comparisons across snapshots and fleet-wide distributions.

"Previous snapshot" always means the instance's latest earlier snapshot.
It is found on the small table of (instance, snapshot) pairs and joined
back on full keys, so the big tables are shuffled by their own keys and
never windowed per instance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K


def previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """(instance_id, snapshot_ts, prev_ts) for snapshots that have a predecessor."""
    w = Window.partitionBy("instance_id").orderBy("snapshot_ts")
    return (snapshots.select(*K).distinct()
            .withColumn("prev_ts", F.lag("snapshot_ts").over(w))
            .filter(F.col("prev_ts").isNotNull()))


COUNTERS = [("waiting_tasks_count", "delta_tasks"), ("wait_time_ms", "delta_wait_ms"),
            ("signal_wait_time_ms", "delta_signal_ms")]


def wait_deltas(wait_stats: DataFrame, instances: DataFrame) -> DataFrame:
    """Per-interval waits from cumulative counters.

    Counters restart with the server: when the start time changed, or a
    counter went down, the interval amount is the current value itself.
    """
    key = ["is_database_level", "wait_type"]
    waits = wait_stats.groupBy(*K, *key).agg(*[F.sum(c).alias(c) for c, _ in COUNTERS])
    starts = instances.select(*K, "start_time")
    prev = (previous_snapshots(instances)
            .join(starts, K)
            .join(starts.select("instance_id", F.col("snapshot_ts").alias("prev_ts"),
                                F.col("start_time").alias("prev_start")),
                  ["instance_id", "prev_ts"], "left"))
    before = waits.select("instance_id", F.col("snapshot_ts").alias("prev_ts"), *key,
                          *[F.col(c).alias(f"_p_{c}") for c, _ in COUNTERS])
    df = (waits.join(prev, K)
          .join(before, ["instance_id", "prev_ts", *key], "left"))
    same_run = F.coalesce(F.col("start_time") == F.col("prev_start"), F.lit(False))
    for c, _ in COUNTERS:
        same_run = same_run & (F.col(c) >= F.coalesce(F.col(f"_p_{c}"), F.lit(0)))
    deltas = [F.when(same_run, F.col(c) - F.coalesce(F.col(f"_p_{c}"), F.lit(0)))
              .otherwise(F.col(c)).alias(d) for c, d in COUNTERS]
    return (df.select(*K, *key, *deltas)
            .withColumn("seconds", F.col("delta_wait_ms") / 1000.0))


def heap_growth(index_partitions: DataFrame) -> DataFrame:
    """Row growth of heap tables since the instance's previous snapshot."""
    db = ["database_id", "object_id"]
    heaps = (index_partitions.filter(F.col("index_id") == 0)
             .groupBy(*K, *db).agg(F.sum("row_count").alias("heap_rows")))
    prev = previous_snapshots(index_partitions.select(*K))
    before = heaps.select("instance_id", F.col("snapshot_ts").alias("prev_ts"), *db,
                          F.col("heap_rows").alias("_prev_rows"))
    return (heaps.join(prev, K).join(before, ["instance_id", "prev_ts", *db])
            .select(*K, *db, "heap_rows", (F.col("heap_rows") - F.col("_prev_rows")).alias("growth")))


def late_rows(df: DataFrame, table_name: str) -> DataFrame:
    hours = F.expr("timestampdiff(HOUR, snapshot_ts, collected_at)")
    late = df.filter(F.col("collected_at") > F.col("snapshot_ts") + F.expr("INTERVAL 1 DAY"))
    return (late.groupBy(*K)
            .agg(F.count("*").alias("late_rows"),
                 F.max(hours).cast("bigint").alias("max_delay_hours"))
            .select(*K, F.lit(table_name).alias("table_name"), "late_rows", "max_delay_hours"))


def late_snapshot_report(instances: DataFrame, cached_plans: DataFrame) -> DataFrame:
    """Snapshot exports that arrived more than a day after the snapshot."""
    plans = (cached_plans.select(*K, "plan_handle", "collected_at")
             .dropDuplicates(K + ["plan_handle"]))
    return (late_rows(instances.select(*K, "collected_at"), "instances")
            .unionByName(late_rows(plans, "cached_plans")))


def fleet_wait_percentiles(wait_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fleet p50/p90/p99 of per-snapshot wait time for each wait type.

    `percentile_approx` keeps a mergeable summary per task, so a wait type
    that appears everywhere is still aggregated in parallel; with
    `accuracy` 10,000 the rank error is at most n/10,000.
    """
    w = wait_stats.filter(F.col("waiting_tasks_count") > 0)
    return (w.groupBy("wait_type")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("wait_time_ms", [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("wait_type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))
