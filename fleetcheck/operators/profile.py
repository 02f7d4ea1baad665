"""Descriptive profile of each snapshot: host, instance, features, logs,
session options and waits.  Nothing here is graded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, is_true, snake
from fleetcheck.operators.instance_checks import online_scheduler_count
from fleetcheck.operators.scope import audited_databases
from fleetcheck.operators.versions import version_facts

ON_PREMISES = [1, 2, 3, 4]


def host_profile(instances: DataFrame) -> DataFrame:
    """Host name, platform, architecture, virtualisation, sockets, cores, CPUs, NUMA nodes."""
    v = version_facts(instances).select(*K, "os_arch")
    return instances.join(v, K).select(
        *K, F.coalesce("machine_name", "server_name").alias("host_name"),
        F.col("host_distribution").alias("platform"), F.col("host_release").alias("release"),
        "os_arch", F.col("virtual_machine_type_desc").alias("virtualization"),
        F.col("socket_count").alias("sockets"), "cores_per_socket",
        F.col("cpu_count").alias("cpus"), F.col("numa_node_count").alias("numa_nodes"),
        "service_tier", "hardware_generation")


def instance_profile(instances: DataFrame) -> DataFrame:
    """Name, version, build, edition, collation, schedulers, restart and install dates."""
    pool = F.when(F.col("engine_edition") == 5, F.coalesce("elastic_pool_name", F.lit("No")))
    install = F.array_min(F.transform("principals", lambda p: p["create_date"]))
    return instances.join(online_scheduler_count(instances), K).select(
        *K, "server_name", "product_version", "product_level", "update_level", "build_type",
        "edition", "collation_name", "service_name", F.col("start_time").alias("last_restart"),
        "online_schedulers", install.alias("install_date"), pool.alias("elastic_pool"))


def feature_profile(instances: DataFrame) -> DataFrame:
    """Installed features and enabled trace flags of on-premises snapshots."""
    on = F.array_sort(F.transform(F.filter("trace_flags", lambda t: t["status"] == 1),
                                  lambda t: F.struct(t["trace_flag"].alias("f"),
                                                     t["is_global"].alias("g"))))
    labels = F.transform(on, lambda t: F.concat(t["f"].cast("string"),
                                                F.when(is_true(t["g"]), F.lit("-Global"))
                                                .otherwise(F.lit("-Session"))))
    flags = F.when(F.size(on) > 0, F.array_join(labels, ", "))
    return instances.filter(F.col("engine_edition").isin(ON_PREMISES)).select(
        *K, "is_clustered", "is_hadr_enabled", "is_integrated_security_only", "filestream_level",
        "is_xtp_supported", "is_fulltext_installed", "is_polybase_installed",
        "is_advanced_analytics_installed", "clr_version", flags.alias("trace_flags_on"))


INFORMATIONAL = "This is an informational message; no user action is required."


def licensing_log_lines(error_log: DataFrame, instances: DataFrame) -> DataFrame:
    """Socket and core licensing lines from the lowest log archive that has any."""
    boxes = instances.filter(F.col("engine_edition").isin(ON_PREMISES)).select(*K)
    lines = (error_log.filter(F.col("text").contains("detected") & F.col("text").contains("socket"))
             .join(boxes, K, "left_semi"))
    first = lines.groupBy(*K).agg(F.min("archive_number").alias("archive_number"))
    return (lines.join(first, K + ["archive_number"])
            .select(*K, "archive_number", "log_date",
                    F.trim(F.replace("text", F.lit(INFORMATIONAL), F.lit(""))).alias("text"))
            .distinct())


SESSION_OPTIONS = ["ANSI_NULLS", "ANSI_PADDING", "ANSI_WARNINGS", "ARITHABORT",
                   "CONCAT_NULL_YIELDS_NULL", "QUOTED_IDENTIFIER", "ANSI_NULL_DFLT_ON",
                   "DATEFORMAT", "DATEFIRST", "LANGUAGE", "ISOLATION LEVEL", "LOCK_TIMEOUT",
                   "TEXTSIZE"]


def _option_named(name: str):
    # A one-argument function: Spark passes the element index to a second one.
    def match(o):
        return F.upper(o["set_option"]) == name
    return match


def session_options(database_catalog: DataFrame, instances: DataFrame) -> DataFrame:
    """Per online database: the collecting session's SET options, transport and protocol."""
    opts = [F.array_max(F.transform(F.filter("user_options", _option_named(name)),
                                    lambda o: o["value"])).alias(snake(name))
            for name in SESSION_OPTIONS]
    collector = F.filter("connections", lambda c: is_true(c["is_collector"]))
    conn = instances.select(*K, F.array_max(F.transform(collector, lambda c: c["net_transport"]))
                            .alias("net_transport"),
                            F.array_max(F.transform(collector, lambda c: c["protocol_type"]))
                            .alias("protocol_type"))
    dbs = audited_databases(database_catalog).filter(F.col("state") == 0)
    return dbs.select(*K, "database_id", *opts).join(conn, K, "left")


# Wait types that are idle or background waits and never point at a problem
# (the audit's list of benign waits, in its order).
BENIGN_WAITS = [
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CHKPT", "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE", "CXCONSUMER", "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FSAGENT", "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX", "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE", "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "MEMORY_ALLOCATION_EXT", "ONDEMAND_TASK_QUEUE", "PARALLEL_REDO_DRAIN_WORKER",
    "PARALLEL_REDO_LOG_CACHE", "PARALLEL_REDO_TRAN_LIST", "PARALLEL_REDO_WORKER_SYNC",
    "PARALLEL_REDO_WORKER_WAIT_WORK", "PREEMPTIVE_OS_FLUSHFILEBUFFERS",
    "PREEMPTIVE_XE_GETTARGETSTATE", "PVS_PREALLOCATE", "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "PWAIT_DIRECTLOGCONSUMER_GETNEXT", "PWAIT_EXTENSIBILITY_CLEANUP_TASK",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK", "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH", "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SOS_WORK_DISPATCHER", "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES", "VDI_CLIENT_OTHER",
    "WAIT_FOR_RESULTS", "WAITFOR", "WAITFOR_TASKSHUTDOWN", "WAIT_XTP_RECOVERY",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "WAIT_XTP_CKPT_CLOSE",
    "XE_DISPATCHER_JOIN", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
]


def top_waits(wait_stats: DataFrame, instances: DataFrame, share: float = 95.0) -> DataFrame:
    """The wait types making up the first `share` % of each snapshot's wait time.

    Benign waits and zero counts are dropped; cloud databases (edition 5)
    report database-level waits, the rest server-level ones.  A row is kept
    while the waits ranked before it account for less than `share` %.  The
    window is per snapshot, whose wait types are a bounded list.
    """
    level = instances.select(*K, (F.col("engine_edition") == 5).alias("is_database_level"))
    w = (wait_stats.join(level, K + ["is_database_level"], "left_semi")
         .filter(~F.col("wait_type").isin(BENIGN_WAITS) & (F.col("waiting_tasks_count") > 0))
         .groupBy(*K, "wait_type")
         .agg(F.sum("wait_time_ms").alias("wait_ms"), F.sum("signal_wait_time_ms").alias("signal_ms"),
              F.sum("waiting_tasks_count").alias("wait_count")))
    by_k = Window.partitionBy(*K)
    ranked = Window.partitionBy(*K).orderBy(F.desc("wait_ms"), "wait_type")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    pct = F.try_divide(F.col("wait_ms") * 100.0, F.sum("wait_ms").over(by_k))
    df = (w.withColumn("_pct", pct).filter(F.col("_pct").isNotNull())
          .withColumn("_before", F.coalesce(F.sum("wait_ms").over(before), F.lit(0)).cast("decimal(25,0)"))
          .withColumn("_total", F.sum("wait_ms").over(by_k).cast("decimal(25,0)"))
          .withColumn("rank", F.row_number().over(ranked))
          .filter(F.col("_before") * 100 < F.col("_total") * F.lit(share).cast("decimal(7,4)")))
    return df.select(
        *K, "rank", "wait_type", dec(secs("wait_ms"), 2).alias("wait_s"),
        dec((F.col("wait_ms") - F.col("signal_ms")).cast("decimal(20,3)") / 1000, 2).alias("resource_s"),
        dec(secs("signal_ms"), 2).alias("signal_s"), "wait_count",
        F.round(F.col("_pct"), 2).cast("decimal(5,2)").alias("pct"),
        dec(secs("wait_ms") / F.col("wait_count"), 4).alias("avg_wait_s"),
        dec((F.col("wait_ms") - F.col("signal_ms")).cast("decimal(20,3)") / 1000 / F.col("wait_count"), 4)
        .alias("avg_resource_s"),
        dec(secs("signal_ms") / F.col("wait_count"), 4).alias("avg_signal_s"))


def dec(c, scale: int):
    """Round half up to `scale` places as decimal(16, scale)."""
    return F.round(c, scale).cast(f"decimal(16,{scale})")


def secs(c: str):
    """Milliseconds column as decimal seconds."""
    return F.col(c).cast("decimal(20,3)") / 1000
