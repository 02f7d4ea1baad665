"""Checks on database options (one violation row per database)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, explode_entries, is_false, is_true, quotename
from fleetcheck.operators.scope import audited_databases, in_scope
from fleetcheck.operators.versions import version_facts


def _flag_check(database_catalog: DataFrame, condition) -> DataFrame:
    return (in_scope(database_catalog, "live").filter(condition)
            .select(*K, "database_id", F.col("name").alias("database")))


def auto_create_stats_off(database_catalog: DataFrame) -> DataFrame:
    """Live databases that never create column statistics on their own."""
    return _flag_check(database_catalog, is_false("is_auto_create_stats_on"))


def auto_update_stats_off(database_catalog: DataFrame) -> DataFrame:
    """Live databases whose statistics go stale because auto-update is off."""
    return _flag_check(database_catalog, is_false("is_auto_update_stats_on"))


def auto_close_on(database_catalog: DataFrame) -> DataFrame:
    """Live databases that close when the last user leaves."""
    return _flag_check(database_catalog, is_true("is_auto_close_on"))


def auto_shrink_on(database_catalog: DataFrame) -> DataFrame:
    """Live databases that shrink their files on their own."""
    return _flag_check(database_catalog, is_true("is_auto_shrink_on"))


def page_checksum_off(database_catalog: DataFrame) -> DataFrame:
    """Databases, snapshots included, whose pages are not checksummed."""
    opt = F.col("page_verify_option_desc")
    return (audited_databases(database_catalog)
            .filter(opt != "CHECKSUM")
            .select(*K, "database_id", quotename("name").alias("quoted_database"),
                    F.when(opt == "NONE", F.lit("Disabled")).otherwise(opt).alias("set_option")))


def compat_level_mismatch(database_catalog: DataFrame, instances: DataFrame) -> DataFrame:
    """Live databases below or above the compatibility level native to the server."""
    major = version_facts(instances).select(*K, "major")
    return (in_scope(database_catalog, "live").join(major, K)
            .filter(F.col("compatibility_level") != F.col("major") * 10)
            .select(*K, "database_id", F.col("name").alias("database"), "compatibility_level"))


def database_inaccessible(database_catalog: DataFrame, instances: DataFrame) -> DataFrame:
    """Databases that are unusable: not online or restoring, not standby,
    not read-only, not a mirror copy, and with no request running in them."""
    requests = explode_entries(instances.select(*K, "requests"), "requests")
    in_use = (requests
              .filter((F.col("blocking_session_id") == 0)
                      | (F.col("blocking_session_id") == F.col("session_id")))
              .select(*K, "database_id").distinct())
    candidates = (audited_databases(database_catalog)
                  .filter(~F.col("state_desc").isin("ONLINE", "RESTORING")
                          & is_false("is_in_standby") & is_false("is_read_only")
                          & (F.coalesce(F.col("mirroring_role"), F.lit(1)) != 2)))
    return (candidates.join(in_use, K + ["database_id"], "left_anti")
            .select(*K, "database_id", F.col("name").alias("database"), "state_desc"))


def query_store_off(database_catalog: DataFrame) -> DataFrame:
    """Writable online user databases without a query store."""
    return (in_scope(database_catalog, "query_store").filter(is_false("is_query_store_on"))
            .select(*K, "database_id", F.col("name").alias("database"), "state_desc"))


def query_store_unhealthy(database_catalog: DataFrame) -> DataFrame:
    """Query stores in error, off their desired state, or read-only for a reason."""
    bad = (is_true(F.col("qs_actual_state_desc") == "ERROR")
           | is_true(F.col("qs_actual_state") != F.col("qs_desired_state"))
           | is_true(F.col("qs_readonly_reason") != 0))
    return (in_scope(database_catalog, "query_store")
            .filter(is_true("is_query_store_on") & bad)
            .select(*K, "database_id", F.col("name").alias("database"),
                    F.col("qs_actual_state_desc").alias("actual_state_desc"),
                    F.col("qs_desired_state_desc").alias("desired_state_desc"),
                    F.col("qs_readonly_reason").alias("readonly_reason")))


def statistics_never_updated(database_catalog: DataFrame, object_stats: DataFrame) -> DataFrame:
    """Live databases with auto-update off and no statistic refreshed in the last month.

    The cut-off is one calendar month before the snapshot, never the wall
    clock, so a rerun of an old snapshot gives the same answer.
    """
    recent = (object_stats
              .filter(F.col("last_updated") > F.col("snapshot_ts") - F.expr("INTERVAL 1 MONTH"))
              .select(*K, "database_id").distinct())
    candidates = in_scope(database_catalog, "live").filter(
        is_false("is_auto_update_stats_on") & is_true(F.col("state") == 0) & is_true("has_access"))
    return (candidates.join(recent, K + ["database_id"], "left_anti")
            .select(*K, "database_id", F.col("name").alias("database")))
