"""Job entry points: each takes a Spark session and the folder of an
exported collection run, and returns the job's result as a DataFrame.

Reading goes through `load_tables`, which applies the declared schemas and
removes copied rows, so every job sees the same clean inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcheck.config import AuditConfig
from fleetcheck.functions.columns import K, setting_key
from fleetcheck.operators import (database_checks as dc, history, instance_checks as ic,
                                  error_log, object_checks as oc, plan_cache as pc, profile, report,
                                  scope, settings, support_checks as sc, tempdb_checks as tc,
                                  versions)
from fleetcheck.operators.grading import (Rule, check_errors as _check_errors,
                                          evidence_truncation as _evidence_truncation,
                                          evidence_xml as _evidence_xml,
                                          flat, nest_evidence as _nest_evidence)
from fleetcheck.plans.audit import (RULES, all_violation_rows, run_checks,
                                    union_all)
from fleetcheck.plans import results
from fleetcheck.sources import ingest, release_pages as rp
from fleetcheck.sources.sinks import output_folder
from fleetcheck.sources.tables import Telemetry, load_tables


def _t(spark: SparkSession, path: str) -> Telemetry:
    return load_tables(spark, path)


# Database checks
def auto_create_stats_off(spark, path): return dc.auto_create_stats_off(_t(spark, path).database_catalog)
def auto_update_stats_off(spark, path): return dc.auto_update_stats_off(_t(spark, path).database_catalog)
def auto_close_on(spark, path): return dc.auto_close_on(_t(spark, path).database_catalog)
def auto_shrink_on(spark, path): return dc.auto_shrink_on(_t(spark, path).database_catalog)
def page_checksum_off(spark, path): return dc.page_checksum_off(_t(spark, path).database_catalog)
def query_store_off(spark, path): return dc.query_store_off(_t(spark, path).database_catalog)
def query_store_unhealthy(spark, path): return dc.query_store_unhealthy(_t(spark, path).database_catalog)


def compat_level_mismatch(spark, path):
    t = _t(spark, path)
    return dc.compat_level_mismatch(t.database_catalog, t.instances)


def database_inaccessible(spark, path):
    t = _t(spark, path)
    return dc.database_inaccessible(t.database_catalog, t.instances)


def statistics_never_updated(spark, path):
    t = _t(spark, path)
    return dc.statistics_never_updated(t.database_catalog, t.object_stats)


# Shared frames
def config_pivot(spark, path): return settings.config_pivot(_t(spark, path).configurations)
def config_drift(spark, path): return settings.config_drift(_t(spark, path).configurations)
def database_scope(spark, path): return scope.database_scope(_t(spark, path).database_catalog)
def version_facts(spark, path): return versions.version_facts(_t(spark, path).instances)


# Instance checks
def affinity_overlap(spark, path): return ic.affinity_overlap(_t(spark, path).configurations)
def low_cost_threshold(spark, path): return ic.low_cost_threshold(_t(spark, path).configurations)
def lightweight_pooling_on(spark, path): return ic.lightweight_pooling_on(_t(spark, path).configurations)
def remote_dac_off(spark, path): return ic.remote_dac_off(_t(spark, path).configurations)
def numa_imbalance(spark, path): return ic.numa_imbalance(_t(spark, path).instances)
def agent_not_running(spark, path): return ic.agent_not_running(_t(spark, path).instances)
def recent_crash_dumps(spark, path): return ic.recent_crash_dumps(_t(spark, path).instances)


def adhoc_cache_bloat(spark, path):
    t = _t(spark, path)
    return ic.adhoc_cache_bloat(t.cached_plans, t.configurations)


def maxdop_mismatch(spark, path):
    t = _t(spark, path)
    return ic.maxdop_mismatch(t.configurations, t.instances)


def max_memory_out_of_range(spark, path):
    t = _t(spark, path)
    return ic.max_memory_out_of_range(t.configurations, t.instances)


# Profile
def host_profile(spark, path): return profile.host_profile(_t(spark, path).instances)
def instance_profile(spark, path): return profile.instance_profile(_t(spark, path).instances)
def feature_profile(spark, path): return profile.feature_profile(_t(spark, path).instances)


def licensing_log_lines(spark, path):
    t = _t(spark, path)
    return profile.licensing_log_lines(t.error_log, t.instances)


def session_options(spark, path):
    t = _t(spark, path)
    return profile.session_options(t.database_catalog, t.instances)


def top_waits(spark, path):
    t = _t(spark, path)
    return profile.top_waits(t.wait_stats, t.instances)


# Schema objects
def deprecated_type_columns(spark, path):
    t = _t(spark, path)
    return oc.deprecated_type_columns(t.database_catalog, t.table_columns)


def unindexed_foreign_keys(spark, path):
    t = _t(spark, path)
    return oc.unindexed_foreign_keys(t.database_catalog, t.foreign_keys, t.index_partitions,
                                     t.table_columns)


def large_heaps(spark, path):
    t = _t(spark, path)
    return oc.large_heaps(t.database_catalog, t.index_partitions, t.table_columns)


def heap_row_totals(spark, path):
    t = _t(spark, path)
    return oc.heap_row_totals(t.database_catalog, t.index_partitions)


def identity_near_overflow(spark, path):
    t = _t(spark, path)
    return oc.identity_near_overflow(t.database_catalog, t.table_columns)


def sequence_near_overflow(spark, path):
    return oc.sequence_near_overflow(_t(spark, path).database_catalog)


def fragmented_indexes(spark, path):
    t = _t(spark, path)
    return oc.fragmented_indexes(t.database_catalog, t.index_partitions)


# Temp database
def tempdb_file_count(spark, path):
    t = _t(spark, path)
    return tc.tempdb_file_count(t.db_files, t.instances)


def tempdb_unequal_files(spark, path): return tc.tempdb_unequal_files(_t(spark, path).db_files)
def tempdb_on_system_drive(spark, path): return tc.tempdb_on_system_drive(_t(spark, path).db_files)
def tempdb_shared_drive(spark, path): return tc.tempdb_shared_drive(_t(spark, path).db_files)


def tempdb_uneven_growth(spark, path):
    t = _t(spark, path)
    return tc.tempdb_uneven_growth(t.instances, t.configurations)


def tempdb_mixed_extents(spark, path):
    t = _t(spark, path)
    return tc.tempdb_mixed_extents(t.instances, t.configurations, t.database_catalog)


# Plan cache
def plan_features(spark, path, tasks=None): return pc.plan_features(_t(spark, path).cached_plans, tasks=tasks)
def plan_reuse_growth(spark, path): return pc.plan_reuse_growth(_t(spark, path).cached_plans)
def approx_distinct_plans(spark, path): return pc.approx_distinct_plans(_t(spark, path).cached_plans)


def _plans(check):
    def job(spark, path):
        return pc.plans_check(pc.plan_counts(_t(spark, path).cached_plans), check)
    job.__name__ = check
    job.__doc__ = f"Snapshots with cached plans matching the `{check}` pattern, and how many."
    return job


plans_clustered_index_scan = _plans("plans_clustered_index_scan")
plans_index_scan = _plans("plans_index_scan")
plans_table_scan = _plans("plans_table_scan")
plans_lookup = _plans("plans_lookup")
plans_rid_lookup = _plans("plans_rid_lookup")
plans_table_spool = _plans("plans_table_spool")
plans_index_spool = _plans("plans_index_spool")
plans_missing_index = _plans("plans_missing_index")
plans_sort = _plans("plans_sort")
plans_implicit_conversion = _plans("plans_implicit_conversion")
plans_user_function = _plans("plans_user_function")
plans_remote_query = _plans("plans_remote_query")
plans_compile_memory_exceeded = _plans("plans_compile_memory_exceeded")
plans_table_variable = _plans("plans_table_variable")
plans_warning = _plans("plans_warning")
plans_nonsargable_function = _plans("plans_nonsargable_function")
plans_nonsargable_join = _plans("plans_nonsargable_join")
plans_leading_wildcard_like = _plans("plans_leading_wildcard_like")


# Releases and support
def html_table_cells(spark, path): return rp.html_table_cells(_t(spark, path).release_pages)
def latest_builds(spark, path): return rp.latest_builds(_t(spark, path).release_pages)
def lifecycle_calendar(spark, path): return rp.lifecycle_calendar(_t(spark, path).release_pages)


def build_outdated(spark, path):
    t = _t(spark, path)
    return sc.build_outdated(t.instances, t.release_pages)


def mainstream_support_ended(spark, path):
    t = _t(spark, path)
    return sc.mainstream_support_ended(t.instances, t.release_pages)


def extended_support_ended(spark, path):
    t = _t(spark, path)
    return sc.extended_support_ended(t.instances, t.release_pages)


# History and fleet distributions
def wait_deltas(spark, path):
    t = _t(spark, path)
    return history.wait_deltas(t.wait_stats, t.instances)


def heap_growth(spark, path): return history.heap_growth(_t(spark, path).index_partitions)
def fleet_wait_percentiles(spark, path): return history.fleet_wait_percentiles(_t(spark, path).wait_stats)


def late_snapshot_report(spark, path):
    t = _t(spark, path)
    return history.late_snapshot_report(t.instances, t.cached_plans)


# Audit, grading and reports
def fleet_health_audit(spark, path, cfg: AuditConfig | None = None, checks=None) -> DataFrame:
    """All (or the selected) checks for every snapshot: one graded finding each."""
    return run_checks(_t(spark, path), cfg, checks)


def grade_check(spark, path, check: str = "compat_level_mismatch") -> DataFrame:
    """Findings of a single check, graded on its own (passes included)."""
    t = _t(spark, path)
    return run_checks(t, keys=[check])


def nest_evidence(spark, path) -> DataFrame:
    """Evidence document (JSON array) per snapshot and failing check."""
    return _nest_evidence(all_violation_rows(_t(spark, path), AuditConfig(), RULES))


def evidence_xml(spark, path) -> DataFrame:
    """Evidence per snapshot and failing check rendered as XML."""
    t = _t(spark, path)
    cfg = AuditConfig()
    return union_all([_evidence_xml(r.key, r.violations(t, cfg))
                      for r in RULES])


def check_errors(spark, path): return _check_errors(_t(spark, path).instances, RULES)


def _findings(spark, path):
    return run_checks(_t(spark, path))


def evidence_truncation(spark, path):
    """Per finding with violations: how many its evidence leaves out (none)."""
    return _evidence_truncation(_findings(spark, path))


def corrected_audit(spark, path):
    """All checks with the known mistakes of the established rules corrected."""
    return run_checks(_t(spark, path), AuditConfig(corrected=True))


#: A check as a caller defines it: its violation rows, its sources and its grades.
COMMAND_SHELL_ON = Rule(
    "xp_cmdshell_on", 101, "xp_cmdshell is enabled", "P", ("configurations",),
    lambda t, cfg: t.configurations.filter((setting_key("name") == "xp_cmdshell") & (F.col("value_in_use") != 0))
    .groupBy(*K).agg(F.max("value_in_use").alias("value_in_use")),
    flat(3, 3, 1, 1))


def custom_check_audit(spark, path, own=(COMMAND_SHELL_ON,)):
    """All built-in checks and the caller's own ones."""
    return run_checks(_t(spark, path), own=own)


def finding_episodes(spark, path): return report.finding_episodes(_findings(spark, path))


def instance_score(spark, path): return report.instance_score(_findings(spark, path))
def score_band(spark, path): return report.score_band(report.instance_score(_findings(spark, path)))
def failed_checks(spark, path): return report.failed_checks(_findings(spark, path))
def passed_checks(spark, path): return report.passed_checks(_findings(spark, path))
def key_findings(spark, path): return report.key_findings(report.failed_checks(_findings(spark, path)))
def score_history(spark, path): return report.score_history(report.instance_score(_findings(spark, path)))
def fleet_check_failure_rates(spark, path): return report.fleet_check_failure_rates(_findings(spark, path))


def remediation_advice(spark, path):
    t = _t(spark, path)
    return report.remediation_advice(run_checks(t), settings.config_pivot(t.configurations))


def report_document(spark, path):
    t = _t(spark, path)
    return report.report_document(run_checks(t), profile.instance_profile(t.instances))


def identity_exhaustion_forecast(spark, path):
    t = _t(spark, path)
    return oc.identity_exhaustion_forecast(t.database_catalog, t.table_columns)


def missing_index_suggestions(spark, path): return pc.missing_index_suggestions(_t(spark, path).cached_plans)
def plan_table_access(spark, path): return pc.plan_table_access(_t(spark, path).cached_plans)
def adhoc_query_families(spark, path): return pc.adhoc_query_families(_t(spark, path).cached_plans)
def configuration_outliers(spark, path): return settings.configuration_outliers(_t(spark, path).configurations)
def redundant_indexes(spark, path): return oc.redundant_indexes(_t(spark, path).index_partitions)
def error_log_patterns(spark, path): return error_log.error_log_patterns(_t(spark, path).raw("error_log"))


# Jobs that write tables.  Their output goes to a fresh folder under the
# session's shared checkpoint folder (spark.checkpoint.dir).
def snapshot_ingest_validation(spark, path):
    """Per-table ingest summary; clean and quarantined rows are written."""
    return ingest.snapshot_ingest_validation(spark, path, output_folder(spark, "ingest"))


def audit_results_write(spark, path):
    """Writes the score, failed, passed and error tables and summarises them."""
    return results.audit_results_write(spark, path, output_folder(spark, "audit-results"))


def client_report(spark, path):
    """Writes each snapshot's health report as a web page and returns the pages."""
    return results.client_report(spark, path, output_folder(spark, "client-report"))


def violations_tables(spark, path):
    """Writes every check's violation rows beside the findings and summarises them."""
    return results.violations_tables(spark, path, output_folder(spark, "violations"))


def incremental_audit_merge(spark, path):
    """Audits the snapshots not yet processed into a fresh findings table."""
    return results.incremental_audit_merge(spark, path, output_folder(spark, "incremental"))
