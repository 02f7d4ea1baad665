"""Whole-audit properties on the exported test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetcheck import jobs
from fleetcheck.config import AuditConfig
from fleetcheck.operators import report
from fleetcheck.plans.audit import RULES, run_checks
from fleetcheck.sources import schemas
from fleetcheck.sources.tables import Telemetry, load_tables

K = ["instance_id", "snapshot_ts"]
STORED = [r.key for r in RULES if r.check_id <= 50]


@pytest.fixture(scope="module")
def audit(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    return path, run_checks(load_tables(spark, path)).cache()


def test_one_finding_per_snapshot_and_check(spark, audit):
    path, f = audit
    t = load_tables(spark, path)
    blocked = jobs.check_errors(spark, path).select(*K, "check_key").distinct().count()
    n_k = t.instances.count()
    assert f.count() == n_k * len(RULES) - blocked
    assert f.select(*K, "check_key").distinct().count() == f.count()


def test_worst_case_checksum_and_score_range(audit):
    _, f = audit
    sums = (f.filter(F.col("check_key").isin(STORED)).groupBy(*K)
            .agg(F.count("*").alias("n"), F.sum("worst_case_impact").alias("w")).collect())
    complete = [r for r in sums if r.n == len(STORED)]
    assert complete and all(r.w == 133 for r in complete)
    scores = [r.score for r in report.instance_score(f).collect()]
    assert all(s is None or 0 <= s <= 100 for s in scores)


def test_violation_counts_match_each_check(spark, audit):
    path, f = audit
    for rule in RULES:
        if rule.key in ("tempdb_file_count",) or rule.stats:
            continue
        per_k = getattr(jobs, rule.key)(spark, path).groupBy(*K).count()
        got = (f.filter((F.col("check_key") == rule.key) & (F.col("violation_count") > 0))
               .select(*K, F.col("violation_count").alias("count")))
        blocked = jobs.check_errors(spark, path).filter(F.col("check_key") == rule.key).select(*K)
        want = per_k.join(blocked, K, "left_anti")
        assert sorted(got.collect()) == sorted(want.collect()), rule.key


def test_passes_have_no_evidence_and_fails_have_some(audit):
    _, f = audit
    assert f.filter(~F.col("requires_attention") & (F.col("violation_count") == 0)
                    & F.col("evidence").isNotNull()).count() == 0
    assert f.filter(F.col("requires_attention") & F.col("evidence").isNull()
                    & F.col("violation_count").isNotNull()).count() == 0


def test_blocked_source_removes_only_that_snapshots_findings(spark, audit):
    path, f = audit
    errs = jobs.check_errors(spark, path).select(*K, "check_key").distinct().collect()
    for e in errs:
        assert f.filter((F.col("instance_id") == e.instance_id) & (F.col("snapshot_ts") == e.snapshot_ts)
                        & (F.col("check_key") == e.check_key)).count() == 0


class _Subset(Telemetry):
    """The same export restricted to some instances."""

    def __init__(self, spark, path, ids):
        super().__init__(spark, path)
        self._ids = ids

    def raw(self, name):
        df = super().raw(name)
        return df if name in schemas.LOOKUP_TABLES else df.filter(F.col("instance_id").isin(self._ids))


def test_other_instances_do_not_change_findings(spark, audit):
    path, f = audit
    ids = [r.instance_id for r in f.select("instance_id").distinct().orderBy("instance_id").limit(2).collect()]
    sub = run_checks(_Subset(spark, path, ids), AuditConfig())
    full = f.filter(F.col("instance_id").isin(ids))
    assert sorted(sub.collect()) == sorted(full.collect())


def test_fragmentation_switch_fails_with_unknown_count(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    f = run_checks(load_tables(spark, path), AuditConfig(fragmentation_enabled=False),
                   ["fragmented_indexes", "auto_close_on"])
    frag = f.filter(F.col("check_key") == "fragmented_indexes").collect()
    assert frag and all(r.requires_attention and r.violation_count is None for r in frag)


def test_plan_rows_from_one_pass_equal_the_checks_one_by_one(spark, data_dir):
    from fleetcheck.operators.grading import violation_rows
    from fleetcheck.plans.audit import RULES_BY_KEY, plan_violation_rows
    from fleetcheck.functions.showplan import PLAN_PATTERNS
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    cfg = AuditConfig()
    one_pass = sorted(plan_violation_rows(t, cfg, list(PLAN_PATTERNS)).collect())
    singly = sorted(r for c in PLAN_PATTERNS
                    for r in violation_rows(RULES_BY_KEY[c], RULES_BY_KEY[c].violations(t, cfg)).collect())
    assert one_pass == singly and len(one_pass) > 0
