"""Instance-wide configuration checks (at most one violation row per snapshot,
except the service, dump and NUMA checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, explode_entries, hundredths_to_percent, is_true, percent_hundredths
from fleetcheck.operators.settings import pivot_settings
from fleetcheck.operators.versions import version_facts


def affinity_overlap(configurations: DataFrame, corrected: bool = False) -> DataFrame:
    """Snapshots whose CPU affinity and I/O affinity masks share a processor.

    The configured values are compared.  Only the 32-bit masks count unless
    `corrected` also tests the 64-bit pair.
    """
    s = pivot_settings(configurations, ["affinity mask", "affinity I/O mask",
                                        "affinity64 mask", "affinity64 I/O mask"])
    low = F.col("affinity_mask_value").bitwiseAND(F.col("affinity_io_mask_value")) != 0
    cond = is_true(low)
    if corrected:
        high = F.col("affinity64_mask_value").bitwiseAND(F.col("affinity64_io_mask_value")) != 0
        cond = cond | is_true(high)
    return s.filter(cond).select(*K, F.col("affinity_mask_value").alias("affinity_mask"),
                                 F.col("affinity_io_mask_value").alias("affinity_io_mask"))


def low_cost_threshold(configurations: DataFrame) -> DataFrame:
    """Snapshots whose running cost threshold for parallelism is 5 or lower."""
    s = pivot_settings(configurations, ["cost threshold for parallelism"])
    v = F.col("cost_threshold_for_parallelism_in_use")
    return s.filter(v <= 5).select(*K, v.alias("current_value"))


def lightweight_pooling_on(configurations: DataFrame) -> DataFrame:
    """Snapshots with lightweight (fiber) pooling configured on."""
    s = pivot_settings(configurations, ["lightweight pooling"])
    v = F.col("lightweight_pooling_value")
    return s.filter(v != 0).select(*K, v.alias("value"))


def remote_dac_off(configurations: DataFrame) -> DataFrame:
    """Snapshots where the dedicated admin connection is local-only."""
    s = pivot_settings(configurations, ["remote admin connections"])
    v = F.col("remote_admin_connections_value")
    return s.filter(v == 0).select(*K, v.alias("value"))


def plan_cache_bytes(cached_plans: DataFrame) -> DataFrame:
    """Per snapshot: bytes of single-use ad hoc plans and of all plans.

    Copies of a plan row are removed on the plan key after projecting the
    four small columns, so the plan text never enters the shuffle.
    """
    plans = (cached_plans.select(*K, "plan_handle", "objtype", "usecounts", "size_in_bytes")
             .dropDuplicates(K + ["plan_handle"]))
    single_use = (F.col("objtype") == "Adhoc") & (F.col("usecounts") == 1)
    return plans.groupBy(*K).agg(
        F.sum(F.when(single_use, F.col("size_in_bytes")).otherwise(0)).alias("adhoc_bytes"),
        F.sum("size_in_bytes").alias("total_bytes"))


def adhoc_cache_bloat(cached_plans: DataFrame, configurations: DataFrame) -> DataFrame:
    """Snapshots where single-use ad hoc plans hold over half the plan cache
    and ad hoc optimisation is off."""
    # A hundredth of the ratio is a whole percent, so the percentage of the
    # hundredfold total is the ratio, rounded once.
    ratio = hundredths_to_percent(percent_hundredths(
        F.col("adhoc_bytes").cast("decimal(38,0)"), F.col("total_bytes").cast("decimal(38,0)") * 100)).cast("decimal(5,2)")
    bytes_ = plan_cache_bytes(cached_plans).filter(F.col("total_bytes") != 0)
    s = pivot_settings(configurations, ["optimize for ad hoc workloads"])
    cfg = F.col("optimize_for_ad_hoc_workloads_in_use")
    return (bytes_.withColumn("adhoc_ratio", ratio).join(s, K)
            .filter((F.col("adhoc_ratio") > F.lit(0.5)) & (cfg == 0))
            .select(*K, "adhoc_ratio", cfg.alias("current_config")))


def online_scheduler_count(instances: DataFrame) -> DataFrame:
    """Per snapshot: visible online schedulers (the CPUs queries can use)."""
    return instances.select(*K, F.size(F.filter(
        "schedulers", lambda s: (s["status"] == "VISIBLE ONLINE") & is_true(s["is_online"])))
        .cast("int").alias("online_schedulers"))


def maxdop_layout(instances: DataFrame) -> DataFrame:
    """Per snapshot: online scheduler count and NUMA layout (memory nodes, largest node)."""
    online = F.size(F.filter("schedulers", lambda s: (s["scheduler_id"] <= 1048575)
                             & is_true(s["is_online"])))
    nodes = (explode_entries(instances.select(*K, "os_nodes"), "os_nodes")
             .filter((F.col("node_id") != 64) & (F.col("memory_node_id") != 64))
             .groupBy(*K, "memory_node_id").agg(F.sum("online_scheduler_count").alias("cpus"))
             .groupBy(*K).agg(F.count("*").cast("int").alias("numa_nodes"),
                              F.max("cpus").cast("int").alias("cpus_per_node")))
    return instances.select(*K, online.cast("bigint").alias("online_cpus")).join(nodes, K, "left")


def recommended_maxdop(major, n, lp):
    """Recommended MAXDOP from major version, memory nodes and CPUs per node."""
    old = major.between(10, 12) & (n >= 1)
    new = major > 12
    return (F.when(old & (lp <= 8), lp).when(old & (lp > 8), F.lit(8))
            .when(new & (n == 1) & (lp <= 8), lp).when(new & (n == 1) & (lp > 8), F.lit(8))
            .when(new & (n > 1) & (lp <= 16), lp)
            .when(new & (n > 1) & (lp > 16) & (F.floor(lp / 2) <= 16), F.floor(lp / 2).cast("int"))
            .when(new & (n > 1) & (lp > 16), F.lit(16))
            .cast("int"))


def maxdop_mismatch(configurations: DataFrame, instances: DataFrame) -> DataFrame:
    """Snapshots whose effective MAXDOP differs from the recommendation, or is 1."""
    s = pivot_settings(configurations, ["max degree of parallelism"])
    layout = maxdop_layout(instances).join(version_facts(instances).select(*K, "major"), K)
    df = layout.join(s, K)
    setting = F.col("max_degree_of_parallelism_in_use")
    effective = F.when(setting == 0, F.col("online_cpus")).otherwise(setting)
    rec = recommended_maxdop(F.col("major"), F.col("numa_nodes"), F.col("cpus_per_node"))
    df = df.withColumn("effective", effective).withColumn("recommended", rec)
    return (df.filter((F.col("effective") == 1)
                      | is_true(F.col("effective") != F.col("recommended")))
            .select(*K, "effective", "numa_nodes", "cpus_per_node",
                    F.when(F.col("numa_nodes") == 1, 8).otherwise(16).alias("threshold"),
                    "recommended"))


# Thread stack size per (OS architecture, engine architecture), in MB.
STACK_MB = {("X86", "X86"): "0.5", ("X64", "X86"): "0.75", ("X64", "X64"): "2", ("IA64", "IA64"): "4"}


def max_memory_band(configurations: DataFrame, instances: DataFrame) -> DataFrame:
    """Per snapshot: configured max server memory and the recommended band."""
    v = version_facts(instances)
    stack = F.lit(None).cast("decimal(4,2)")
    for (os_a, sql_a), mb in STACK_MB.items():
        stack = F.when((F.col("os_arch") == os_a) & (F.col("sql_arch") == sql_a),
                       F.lit(mb).cast("decimal(4,2)")).otherwise(stack)
    s = pivot_settings(configurations, ["max server memory (MB)"])
    total_mb = F.expr("total_physical_memory_kb div 1024")
    df = (instances.select(*K, "total_physical_memory_kb", "max_workers_count")
          .join(v.select(*K, stack.alias("stack_mb")), K)
          .join(s, K))
    # Truncation toward zero, as an integer cast of the decimal does.
    rec = ((total_mb.cast("decimal(20,2)") - F.col("max_workers_count") * F.col("stack_mb"))
           * F.lit("0.75").cast("decimal(3,2)")).cast("long")
    df = df.withColumn("recommended_mb", rec)
    low = (F.col("recommended_mb") * F.lit("0.8").cast("decimal(2,1)")).cast("long")
    return df.select(*K, F.col("max_server_memory_mb_value").alias("current_mb"),
                     low.alias("low_mb"), "recommended_mb")


def max_memory_out_of_range(configurations: DataFrame, instances: DataFrame) -> DataFrame:
    """Snapshots whose max server memory is outside [low, recommended]."""
    band = max_memory_band(configurations, instances)
    cur = F.col("current_mb")
    return band.filter((cur < F.col("low_mb")) | (cur > F.col("recommended_mb")))


NUMA_MEASURES = ["connections", "load factor", "online schedulers", "active workers",
                 "avg load balance"]


def numa_imbalance(instances: DataFrame) -> DataFrame:
    """Load measures that are uneven across memory nodes.

    Each measure is summed per CPU node, mapped to its memory node (DAC nodes
    left out), and compared with that node's fair share.  All rows of a
    measure are reported when utilisation differs between memory nodes.  A
    measure whose total is zero has no defined share and is skipped.
    """
    nodes = (explode_entries(instances.select(*K, "os_nodes"), "os_nodes")
             .filter(F.col("node_state_desc") != "ONLINE DAC"))
    conn = (explode_entries(instances.select(*K, "connections"), "connections")
            .groupBy(*K, F.col("node_affinity").alias("node_id"))
            .agg(F.count("*").cast("long").alias("load_value"))
            .withColumn("load_type", F.lit("connections")))
    sched = (explode_entries(instances.select(*K, "schedulers"), "schedulers")
             .filter((F.col("status") == "VISIBLE ONLINE") & is_true("is_online"))
             .groupBy(*K, F.col("parent_node_id").alias("node_id"))
             .agg(F.sum("load_factor").cast("long").alias("load_value"))
             .withColumn("load_type", F.lit("load factor")))
    node_measures = nodes.select(*K, "node_id", F.inline(F.array(
        F.struct(F.lit("online schedulers").alias("load_type"),
                 F.col("online_scheduler_count").cast("long").alias("load_value")),
        F.struct(F.lit("active workers").alias("load_type"),
                 F.col("active_worker_count").cast("long").alias("load_value")),
        F.struct(F.lit("avg load balance").alias("load_type"),
                 F.col("avg_load_balance").cast("long").alias("load_value")))))
    loads = conn.unionByName(sched).unionByName(node_measures)
    per_mem = (loads.join(nodes.select(*K, "node_id", "memory_node_id"), K + ["node_id"])
               .groupBy(*K, "memory_node_id", "load_type")
               .agg(F.count("*").cast("int").alias("cpu_nodes_count"),
                    F.sum("load_value").alias("load_value")))
    w = Window.partitionBy(*K, "load_type")
    df = (per_mem
          .withColumn("node_pct", F.round(F.lit(100.0) / F.count("*").over(w), 2))
          .withColumn("total_load_value", F.sum("load_value").over(w))
          .withColumn("load_pct", F.round(F.try_divide(F.col("load_value") * 100.0,
                                                       F.col("total_load_value")), 2))
          .filter(F.col("load_pct").isNotNull())
          .withColumn("utilization_pct", F.col("load_pct") * 100.0 / F.col("node_pct")))
    spread = F.max("utilization_pct").over(w) - F.min("utilization_pct").over(w)
    return (df.withColumn("_spread", spread).filter(F.col("_spread") != 0)
            .select(*K, "memory_node_id", "node_pct", "cpu_nodes_count", "load_type",
                    "load_value", "total_load_value", "load_pct", "utilization_pct"))


def agent_not_running(instances: DataFrame) -> DataFrame:
    """Job agent services that are not running, outside the Express edition."""
    svc = explode_entries(instances.filter(F.col("engine_edition") != 4).select(*K, "services"),
                          "services")
    return (svc.filter(F.lower(F.col("servicename")).startswith("sql server agent")
                       & (F.col("status") != 4))
            .select(*K, "servicename", "status_desc").distinct())


def recent_crash_dumps(instances: DataFrame) -> DataFrame:
    """Memory dumps written in the 30 days before each snapshot (or after it)."""
    dumps = explode_entries(instances.select(*K, "memory_dumps"), "memory_dumps")
    return (dumps.filter(F.col("creation_time") > F.col("snapshot_ts") - F.expr("INTERVAL 30 DAYS"))
            .select(*K, "creation_time", "filename").distinct())
