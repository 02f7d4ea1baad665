"""Checks on the temp database's files and allocation settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, is_true
from fleetcheck.operators.instance_checks import online_scheduler_count
from fleetcheck.operators.scope import TEMP_DATABASE_ID
from fleetcheck.operators.settings import pivot_settings
from fleetcheck.operators.versions import version_facts


def temp_files(db_files: DataFrame) -> DataFrame:
    return db_files.filter(F.col("database_id") == TEMP_DATABASE_ID)


def tempdb_file_count(db_files: DataFrame, instances: DataFrame) -> DataFrame:
    """Snapshots whose number of temp data files differs from min(CPUs, 8).

    Every such snapshot gets a row; only a labelled row needs attention
    (twelve files on sixteen CPUs differs but is acceptable).
    """
    files = (temp_files(db_files).filter(F.col("type") == 0)
             .groupBy(*K).agg(F.count("*").cast("int").alias("files")))
    df = (online_scheduler_count(instances).join(files, K, "left")
          .withColumn("files", F.coalesce("files", F.lit(0)))
          .withColumn("recommended", F.least(F.col("online_schedulers"), F.lit(8))))
    f, c, r = F.col("files"), F.col("online_schedulers"), F.col("recommended")
    label = (F.when(f > c, "too many").when(f < r, "too few")
             .when((c > 8) & (f % 4 != 0), "not a multiple of 4"))
    return (df.filter(f != r)
            .select(*K, "files", "recommended", label.alias("risk_label")))


def tempdb_unequal_files(db_files: DataFrame) -> DataFrame:
    """Snapshots whose temp data files are not all the same size."""
    return (temp_files(db_files).filter(~F.col("type_desc").eqNullSafe("LOG"))
            .groupBy(*K).agg(F.count("*").cast("int").alias("files"),
                             F.countDistinct("size").cast("int").alias("distinct_sizes"))
            .filter(F.col("distinct_sizes") > 1))


def tempdb_on_system_drive(db_files: DataFrame) -> DataFrame:
    """Temp database files, log included, on the C drive."""
    return (temp_files(db_files).filter(F.upper("physical_name").startswith("C:"))
            .select(*K, F.col("name").alias("file_name"), "physical_name"))


def _drive(c: str):
    return F.upper(F.substring(c, 1, 2))


def tempdb_shared_drive(db_files: DataFrame) -> DataFrame:
    """Other databases' files on a drive that also holds a temp database file."""
    temp_drives = temp_files(db_files).select(*K, _drive("physical_name").alias("drive")).distinct()
    others = (db_files.filter(F.col("database_id") != TEMP_DATABASE_ID)
              .withColumn("drive", _drive("physical_name")))
    return (others.join(temp_drives, K + ["drive"], "left_semi")
            .select(*K, F.col("database_name").alias("database"),
                    F.col("name").alias("file_name"), "physical_name"))


def _trace_setting(configurations: DataFrame, instances: DataFrame) -> DataFrame:
    v = version_facts(instances).select(*K, "major", "major_minor")
    s = pivot_settings(configurations, ["default trace enabled"])
    return v.join(s, K, "left")


def _version_label():
    return F.col("major_minor").cast("string").alias("version_label")


def _trace_flag_on(setting: Column, flag: int, corrected: bool) -> Column:
    """Whether older versions count as having this trace flag; `corrected` reads the list of flags."""
    if corrected:
        return is_true(F.exists("trace_flags", lambda f: (f["trace_flag"] == flag) & (f["status"] == 1) & f["is_global"]))
    return is_true(setting == flag)


def tempdb_uneven_growth(instances: DataFrame, configurations: DataFrame, corrected: bool = False) -> DataFrame:
    """Snapshots whose temp files may not grow together.

    From major version 13 the temp filegroup setting decides; before it, the
    audit looks for flag 1117 in the running value of 'default trace enabled'
    (an on/off setting, so older versions in practice always fail); `corrected`
    looks for the flag among the enabled global ones instead.
    """
    df = (_trace_setting(configurations, instances)
          .join(instances.select(*K, "tempdb_autogrow_all_files", "trace_flags"), K))
    tf_on = _trace_flag_on(F.col("default_trace_enabled_in_use"), 1117, corrected)
    bad = (((F.col("major") >= 13) & (F.col("tempdb_autogrow_all_files") == F.lit(False)))
           | ((F.col("major") < 13) & ~tf_on))
    return df.filter(is_true(bad)).select(*K, _version_label())


def tempdb_mixed_extents(instances: DataFrame, configurations: DataFrame,
                         database_catalog: DataFrame, corrected: bool = False) -> DataFrame:
    """Snapshots whose temp database still allocates mixed extents; before version 13 by flag 1118."""
    temp = (database_catalog.filter(F.col("database_id") == TEMP_DATABASE_ID)
            .groupBy(*K).agg(F.max("is_mixed_page_allocation_on").alias("mixed")))
    df = (_trace_setting(configurations, instances).join(temp, K, "left")
          .join(instances.select(*K, "trace_flags"), K))
    tf_on = _trace_flag_on(F.col("default_trace_enabled_in_use"), 1118, corrected)
    bad = (((F.col("major") >= 13) & is_true("mixed")) | ((F.col("major") < 13) & ~tf_on))
    return df.filter(is_true(bad)).select(*K, _version_label())
