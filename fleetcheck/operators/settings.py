"""Server configuration: named settings per snapshot and their drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, setting_key, snake
from fleetcheck.functions.reuse import per_input

AUDITED_SETTINGS = [
    "affinity mask",
    "affinity64 mask",
    "affinity I/O mask",
    "affinity64 I/O mask",
    "cost threshold for parallelism",
    "lightweight pooling",
    "remote admin connections",
    "optimize for ad hoc workloads",
    "max degree of parallelism",
    "max server memory (MB)",
]

# Every setting any check reads.  The pivot always covers all of them, so
# every check sees one and the same pivot (which an audit run caches once).
ALL_SETTINGS = AUDITED_SETTINGS + ["default trace enabled"]


def pivot_settings(configurations: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot with `<setting>_value` and `<setting>_in_use` columns.

    Names match after trimming blanks, case ignored.  The largest value wins
    when a setting appears twice, so copied export rows need no extra pass:
    the conditional maximum is a map-side partial aggregate.  All known
    settings are pivoted whatever `names` asks for; `names` must be among them.
    """
    unknown = {n.lower() for n in names} - {n.lower() for n in ALL_SETTINGS}
    if unknown:
        raise KeyError(f"settings not pivoted: {sorted(unknown)}")
    return _pivot_all(configurations)


@per_input
def _pivot_all(configurations: DataFrame) -> DataFrame:
    names = ALL_SETTINGS
    key = setting_key("name")
    aggs = []
    for n in names:
        hit = key == n.lower()
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"{snake(n)}_value"))
        aggs.append(F.max(F.when(hit, F.col("value_in_use"))).alias(f"{snake(n)}_in_use"))
    wanted = [n.lower() for n in names]
    return configurations.filter(key.isin(wanted)).groupBy(*K).agg(*aggs)


def config_pivot(configurations: DataFrame) -> DataFrame:
    """Named settings of every snapshot present in `configurations`.

    Snapshots whose export lacks every audited setting still get a row of
    NULLs, so a missing setting is visible as NULL rather than a missing row.
    """
    cols = [f"{snake(n)}_{kind}" for n in AUDITED_SETTINGS for kind in ("value", "in_use")]
    present = configurations.select(*K).distinct()
    pivot = pivot_settings(configurations)
    return present.join(pivot, K, "left").select(*K, *cols)


def config_drift(configurations: DataFrame) -> DataFrame:
    """Settings whose configured value changed since the instance's previous snapshot with it.

    The comparison runs per instance and setting in snapshot order; the
    window is keyed by both, so a busy instance's settings spread over tasks.
    """
    per_setting = (configurations
                   .select("instance_id", "snapshot_ts", setting_key("name").alias("name"), "value")
                   .groupBy("instance_id", "name", "snapshot_ts")
                   .agg(F.max("value").alias("value")))
    w = Window.partitionBy("instance_id", "name").orderBy("snapshot_ts")
    return (per_setting
            .withColumn("old_value", F.lag("value").over(w))
            .withColumn("_n", F.row_number().over(w))
            .filter((F.col("_n") > 1) & ~F.col("old_value").eqNullSafe(F.col("value")))
            .select("instance_id", "name", "snapshot_ts", "old_value",
                    F.col("value").alias("new_value")))


def configuration_outliers(configurations: DataFrame) -> DataFrame:
    """Settings that an instance, at its latest snapshot, runs with another value than most of the fleet.

    The usual value is the one that more than half of the instances having the
    setting run with; settings without one give no rows.
    """
    latest = configurations.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    running = (configurations.join(latest, K, "left_semi")
               .groupBy(*K, setting_key("name").alias("name")).agg(F.max("value_in_use").alias("value_in_use"))
               .filter(F.col("value_in_use").isNotNull()))
    usual = (running.groupBy("name", "value_in_use").agg(F.count("*").alias("n"))
             .groupBy("name").agg(F.max_by("value_in_use", "n").alias("usual_value"), F.sum("n").alias("instances"),
                                  F.max("n").alias("instances_with_usual"))
             .filter(2 * F.col("instances_with_usual") > F.col("instances")))
    return (running.join(usual, "name").filter(F.col("value_in_use") != F.col("usual_value"))
            .select(*K, "name", "value_in_use", "usual_value", "instances", "instances_with_usual"))
