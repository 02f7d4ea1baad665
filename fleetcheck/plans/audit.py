"""The full fleet audit: every rule over every snapshot, graded and scored.

Rules share inputs rather than rescanning them: the plan XML is parsed once
for all eighteen plan checks (the per-snapshot counts are reused through
Spark's exchange reuse), and all rules' counts and evidence are unioned so
grading is one join of (snapshot x check) against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.config import AuditConfig
from fleetcheck.functions.columns import K
from fleetcheck.functions.showplan import PLAN_PATTERNS
from fleetcheck.operators import (database_checks as dc, instance_checks as ic,
                                  object_checks as oc, plan_cache as pc, support_checks as sc,
                                  tempdb_checks as tc, versions)
from fleetcheck.operators.settings import pivot_settings
from fleetcheck.operators.grading import (Grade, Rule, banded_effort, check_errors, flat,
                                          fold_rows, grade_findings, plan_bands,
                                          violation_rows)
from fleetcheck.plans.parsed_plans import parsed_plans


def _maxdop_grade(n, m):
    fail = n > 0
    return Grade(fail, F.lit(3), F.when(fail, 3).otherwise(0), F.when(fail, 2).otherwise(0),
                 F.lit(1))


def _memory_grade(n, m):
    # m is 1 when the setting is below the band and 2 when above it.
    fail = n > 0
    g = F.when(fail, F.coalesce(m, F.lit(0))).otherwise(0)
    return Grade(fail, F.lit(2), g, g, g)


def _file_count_grade(n, m):
    # A row exists whenever files != recommended; m counts labelled rows.
    return Grade(F.coalesce(m, F.lit(0)) > 0, F.lit(2), F.when(n > 0, 2).otherwise(0),
                 F.lit(2), F.lit(1))


def _corrected_file_count_grade(n, m):
    # Nothing to do where the number of files is acceptable.
    fail = F.coalesce(m, F.lit(0)) > 0
    return Grade(fail, F.lit(2), F.when(fail, 2).otherwise(0), F.lit(2), F.lit(1))


def _setting_grade(n, m):
    fail = n > 0
    return Grade(fail, F.lit(2), F.when(fail, 2).otherwise(0), F.lit(1), F.lit(1))


def _fragmentation_grade(n, m):
    skipped = F.coalesce(m == -1, F.lit(False))
    fail = (n > 0) | skipped
    impact = F.when(skipped, 2).when(n <= 10, 1).otherwise(2)
    return Grade(fail, F.lit(2), F.when(fail, impact).otherwise(0), F.when(fail, 1).otherwise(0),
                 F.when(fail, 2).otherwise(0))


def _support_grade(n, m):
    g = F.coalesce(m, F.lit(3))
    return Grade(n > 0, g, g, F.lit(1), F.lit(3))


def _corrected_support_grade(current: int):
    """Grades by whether support has ended, not by the graded weight of its state."""
    def grade(n, m):
        return Grade(n > 0, F.lit(3), F.when(n > 0, current).otherwise(0), F.lit(1), F.lit(3))
    return grade


def _support_stats(column: str):
    def stats(t, cfg: AuditConfig) -> DataFrame:
        rows = sc.support_rows(t.instances, t.release_pages)
        failed = F.col(column) < F.year("snapshot_ts")
        return rows.select(*K, F.when(failed, 1).otherwise(0).cast("bigint").alias("n"),
                           F.col("support_grade").cast("bigint").alias("m"))
    return stats


def _fragmentation(t, cfg: AuditConfig) -> DataFrame:
    return oc.fragmented_indexes(t.database_catalog, t.index_partitions)


def _fragmentation_stats(t, cfg: AuditConfig):
    if cfg.fragmentation_enabled:
        return None
    return t.instances.select(*K, F.lit(None).cast("bigint").alias("n"),
                              F.lit(-1).cast("bigint").alias("m"))


def _plan_violations(check: str):
    def violations(t, cfg: AuditConfig) -> DataFrame:
        return pc.plans_check(shared_plan_counts(t, cfg), check)
    return violations


def shared_plan_counts(t, cfg: AuditConfig) -> DataFrame:
    """Per-snapshot plan counts (one row per snapshot), one frame for all plan checks."""
    def build() -> DataFrame:
        if not cfg.parsed_plans:
            return pc.plan_counts(t.cached_plans, tasks=cfg.plan_tasks)
        parsed = parsed_plans(t, cfg.parsed_plans, cfg.plan_tasks)
        return pc.count_flags(pc.flagged_plans(parsed.join(t.instances.select(*K), K, "left_semi")))

    return t.shared("plan_counts", build)


def _r(key, cid, title, team, sources, fn, grade, **kw):
    return Rule(key, cid, title, team, tuple(sources), fn, grade, **kw)


CFG = ("configurations",)
DBS = ("database_catalog",)

RULES: list[Rule] = [
    _r("affinity_overlap", 1, "CPU and I/O affinity masks overlap", "P", CFG,
       lambda t, c: ic.affinity_overlap(t.configurations, c.corrected), flat(3, 1, 1, 1)),
    _r("low_cost_threshold", 2, "Cost threshold for parallelism is 5 or lower", "PD", CFG,
       lambda t, c: ic.low_cost_threshold(t.configurations), flat(1, 1, 1, 1)),
    _r("lightweight_pooling_on", 3, "Lightweight pooling is on", "P", CFG,
       lambda t, c: ic.lightweight_pooling_on(t.configurations), flat(3, 1, 1, 1)),
    _r("remote_dac_off", 4, "Remote admin connections are off", "P", CFG,
       lambda t, c: ic.remote_dac_off(t.configurations), flat(3, 1, 1, 1)),
    _r("adhoc_cache_bloat", 5, "Single-use ad hoc plans fill the plan cache", "P",
       ("cached_plans", "configurations"),
       lambda t, c: ic.adhoc_cache_bloat(t.cached_plans, t.configurations), flat(1, 1, 1, 1)),
    _r("maxdop_mismatch", 6, "MAXDOP differs from the recommendation", "PD",
       ("configurations", "instances"),
       lambda t, c: ic.maxdop_mismatch(t.configurations, t.instances), _maxdop_grade),
    _r("max_memory_out_of_range", 7, "Max server memory outside the recommended band", "P",
       ("configurations", "instances"),
       lambda t, c: ic.max_memory_out_of_range(t.configurations, t.instances), _memory_grade,
       measure=lambda: F.when(F.col("current_mb") < F.col("low_mb"), 1).otherwise(2),
       measure_fold="max"),
    _r("numa_imbalance", 8, "Load is uneven across NUMA nodes", "P", ("instances",),
       lambda t, c: ic.numa_imbalance(t.instances), flat(3, 3, 3, 1)),
    _r("agent_not_running", 9, "Job agent service is not running", "P", ("instances",),
       lambda t, c: ic.agent_not_running(t.instances), flat(3, 1, 1, 1)),
    _r("recent_crash_dumps", 10, "Memory dumps in the last 30 days", "PD", ("instances",),
       lambda t, c: ic.recent_crash_dumps(t.instances), flat(3, 1, 1, 1)),
    _r("auto_create_stats_off", 11, "Auto-create statistics is off", "P", DBS,
       lambda t, c: dc.auto_create_stats_off(t.database_catalog), flat(3, 3, 1, 1)),
    _r("auto_update_stats_off", 12, "Auto-update statistics is off", "P", DBS,
       lambda t, c: dc.auto_update_stats_off(t.database_catalog), flat(3, 3, 1, 1)),
    _r("auto_close_on", 13, "Auto-close is on", "P", DBS,
       lambda t, c: dc.auto_close_on(t.database_catalog), flat(1, 1, 1, 1)),
    _r("auto_shrink_on", 14, "Auto-shrink is on", "P", DBS,
       lambda t, c: dc.auto_shrink_on(t.database_catalog), flat(1, 1, 1, 1)),
    _r("page_checksum_off", 15, "Page verification is not checksum", "P", DBS,
       lambda t, c: dc.page_checksum_off(t.database_catalog), flat(3, 1, 1, 1)),
    _r("compat_level_mismatch", 16, "Compatibility level differs from the server's", "D",
       ("database_catalog", "instances"),
       lambda t, c: dc.compat_level_mismatch(t.database_catalog, t.instances),
       banded_effort(2, 2, 5, 2, 3, 2)),
    _r("database_inaccessible", 17, "Database is not accessible", "P",
       ("database_catalog", "instances"),
       lambda t, c: dc.database_inaccessible(t.database_catalog, t.instances), flat(3, 1, 1, 1)),
    _r("query_store_off", 18, "Query store is off", "P", DBS,
       lambda t, c: dc.query_store_off(t.database_catalog), flat(3, 1, 1, 1)),
    _r("query_store_unhealthy", 19, "Query store is in error or off its desired state", "P", DBS,
       lambda t, c: dc.query_store_unhealthy(t.database_catalog), flat(3, 1, 1, 1)),
    _r("statistics_never_updated", 20, "Statistics not updated for a month", "P",
       ("database_catalog", "object_stats"),
       lambda t, c: dc.statistics_never_updated(t.database_catalog, t.object_stats),
       flat(3, 3, 1, 1)),
    _r("deprecated_type_columns", 21, "Columns use image, text or ntext", "D",
       ("database_catalog", "table_columns"),
       lambda t, c: oc.deprecated_type_columns(t.database_catalog, t.table_columns, c.corrected),
       banded_effort(1, 1, 10, 2, 3, 2), nest_by=("database",)),
    _r("unindexed_foreign_keys", 22, "Foreign keys without a supporting index", "P",
       ("database_catalog", "foreign_keys", "index_partitions", "table_columns"),
       lambda t, c: oc.unindexed_foreign_keys(t.database_catalog, t.foreign_keys,
                                              t.index_partitions, t.table_columns, c.corrected),
       flat(3, 1, 1, 1), nest_by=("database_id", "database")),
    _r("large_heaps", 23, "Large tables without a clustered index", "D",
       ("database_catalog", "index_partitions", "table_columns"),
       lambda t, c: oc.large_heaps(t.database_catalog, t.index_partitions, t.table_columns,
                                   c.heap_rows_threshold),
       banded_effort(2, 2, 5, 2, 3, 3), nest_by=("database_id", "database")),
    _r("identity_near_overflow", 24, "Identity columns near their type's limit", "D",
       ("database_catalog", "table_columns"),
       lambda t, c: oc.identity_near_overflow(t.database_catalog, t.table_columns,
                                              corrected=c.corrected), flat(3, 1, 1, 1)),
    _r("sequence_near_overflow", 25, "Sequences near their maximum", "D", DBS,
       lambda t, c: oc.sequence_near_overflow(t.database_catalog), flat(3, 1, 1, 1)),
    _r("fragmented_indexes", 26, "Large indexes are heavily fragmented", "P",
       ("database_catalog", "index_partitions"), _fragmentation, _fragmentation_grade,
       stats=_fragmentation_stats, nest_by=("database_id",)),
    _r("tempdb_file_count", 27, "Temp database data file count", "P", ("db_files", "instances"),
       lambda t, c: tc.tempdb_file_count(t.db_files, t.instances), _file_count_grade,
       measure=lambda: F.when(F.col("risk_label").isNotNull(), 1).otherwise(0),
       corrected_grade=_corrected_file_count_grade),
    _r("tempdb_unequal_files", 28, "Temp database data files differ in size", "P", ("db_files",),
       lambda t, c: tc.tempdb_unequal_files(t.db_files), flat(3, 2, 2, 1)),
    _r("tempdb_on_system_drive", 29, "Temp database files on the C drive", "P", ("db_files",),
       lambda t, c: tc.tempdb_on_system_drive(t.db_files), flat(3, 2, 2, 1)),
    _r("tempdb_shared_drive", 30, "Temp database shares a drive with other databases", "P",
       ("db_files",), lambda t, c: tc.tempdb_shared_drive(t.db_files), flat(3, 2, 2, 1)),
    _r("tempdb_uneven_growth", 31, "Temp database files may not grow together", "P",
       ("instances", "configurations"),
       lambda t, c: tc.tempdb_uneven_growth(t.instances, t.configurations, c.corrected), _setting_grade),
    _r("tempdb_mixed_extents", 32, "Temp database allocates mixed extents", "P",
       ("instances", "configurations", "database_catalog"),
       lambda t, c: tc.tempdb_mixed_extents(t.instances, t.configurations, t.database_catalog, c.corrected),
       _setting_grade),
] + [
    _r(check, 33 + i, f"Cached plans: {check[len('plans_'):].replace('_', ' ')}", "D",
       ("cached_plans",), _plan_violations(check), plan_bands,
       measure=lambda: F.col("plan_count"))
    for i, check in enumerate(PLAN_PATTERNS)
] + [
    _r("build_outdated", 51, "A newer build of this major version exists", "PD",
       ("instances", "release_pages"),
       lambda t, c: sc.build_outdated(t.instances, t.release_pages, c.corrected), flat(2, 2, 2, 2)),
    _r("mainstream_support_ended", 52, "Mainstream support has ended", "PD",
       ("instances", "release_pages"),
       lambda t, c: sc.mainstream_support_ended(t.instances, t.release_pages), _support_grade,
       stats=_support_stats("mainstream_end_year"), corrected_grade=_corrected_support_grade(2)),
    _r("extended_support_ended", 53, "Extended support has ended", "PD",
       ("instances", "release_pages"),
       lambda t, c: sc.extended_support_ended(t.instances, t.release_pages), _support_grade,
       stats=_support_stats("extended_end_year"), corrected_grade=_corrected_support_grade(3)),
]

RULES_BY_KEY = {r.key: r for r in RULES}


def select_rules(keys: Iterable[str] | None = None, own: Sequence[Rule] = ()) -> list[Rule]:
    """All rules with the caller's `own` ones, or the named ones of them, in check order."""
    rules = [*RULES, *own]
    known = {r.key for r in rules}
    if len(known) < len(rules):
        raise ValueError("each check needs a key of its own")
    if keys is None:
        return rules
    wanted = set(keys)
    if wanted - known:
        raise KeyError(f"unknown checks: {sorted(wanted - known)}")
    return [r for r in rules if r.key in wanted]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """All parts as one frame.

    Every part has the same columns in the same order, so a positional union
    is exact.  Parts are joined pairwise as a balanced tree: each union is
    analysed once over its two inputs, so building fifty-odd parts costs the
    driver n log n rather than n squared plan traversals (Spark flattens the
    tree into one union when it optimises).
    """
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


def plan_violation_rows(t, cfg: AuditConfig, checks: Sequence[str]) -> DataFrame:
    """Violation rows of the plan checks, all read from one pass over the counts.

    Each plan check's violation is its snapshot's plan count, so one row per
    snapshot and check with a count above zero is unpacked from the shared
    per-snapshot counts; the rows equal those of the checks taken one by one.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("check_key"),
                               F.col(c).cast("bigint").alias("plan_count")) for c in checks])
    return (shared_plan_counts(t, cfg).select(*K, F.inline(pairs))
            .filter(F.col("plan_count") > 0)
            .select(*K, "check_key", F.lit(None).cast("string").alias("parent"),
                    F.to_json(F.struct("plan_count")).alias("row"),
                    F.col("plan_count").alias("mv")))


def all_violation_rows(t, cfg: AuditConfig, rules: Sequence[Rule]) -> DataFrame:
    """Every selected rule's violations as (K, check_key, parent, row, mv), in one frame."""
    frames = []
    for r in rules:
        if r.key in PLAN_PATTERNS:
            continue
        if r.key == "fragmented_indexes" and not cfg.fragmentation_enabled:
            continue
        frames.append(violation_rows(r, r.violations(t, cfg)))
    plan_checks = [r.key for r in rules if r.key in PLAN_PATTERNS]
    if plan_checks:
        frames.append(plan_violation_rows(t, cfg, plan_checks))
    return union_all(frames)


def run_checks(t, cfg: AuditConfig | None = None, keys: Iterable[str] | None = None,
               own: Sequence[Rule] = ()) -> DataFrame:
    """Findings of the selected checks for every snapshot in `instances`.

    `own` are checks that the caller defines; they are graded, scored and
    reported like the built-in ones.

    All rules' violation rows form one frame, and one aggregate folds their
    counts, measures and evidence, so every check runs once and nothing is
    cached beyond the run.  A check whose source could not be read for a
    snapshot (an unresolved collection error) has no finding there, so it
    leaves the score rather than passing silently.
    """
    cfg = cfg or AuditConfig()
    rules = select_rules(keys, own)
    if cfg.corrected:
        rules = [replace(r, grade=r.corrected_grade or r.grade) for r in rules
                 if r.key != "fragmented_indexes" or cfg.fragmentation_enabled]
    stats = {r.key: frame for r in rules if r.stats and (frame := r.stats(t, cfg)) is not None}
    findings = grade_findings(t.instances.select(*K), rules, fold_rows(all_violation_rows(t, cfg, rules), rules), stats)
    blocked = check_errors(t.instances, rules).select(*K, "check_key").distinct()
    return findings.join(blocked, K + ["check_key"], "left_anti")
