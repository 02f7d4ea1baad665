"""Report, history, sketch, release-page and writer jobs checked against
brute-force versions or exact round trips on the exported test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetcheck import jobs
from fleetcheck.operators import history, plan_cache as pc, report
from fleetcheck.plans.audit import run_checks
from fleetcheck.sources import release_pages as rp, schemas
from fleetcheck.sources.tables import load_tables
from rows import frame

K = ["instance_id", "snapshot_ts"]


@pytest.fixture(scope="module")
def path(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def findings(spark, path):
    return run_checks(load_tables(spark, path)).cache()


def test_approx_distinct_plans_is_within_five_percent(spark, path):
    got = {r.snapshot_date: r for r in pc.approx_distinct_plans(load_tables(spark, path).cached_plans).collect()}
    want = duckdb.sql(f"""
        SELECT CAST(snapshot_ts AS DATE) AS d, count(DISTINCT plan_handle) AS n, sum(size_in_bytes) AS b
        FROM (SELECT DISTINCT ON (instance_id, snapshot_ts, plan_handle) *
              FROM read_parquet('{path}/cached_plans.parquet'))
        GROUP BY 1""").fetchall()
    assert len(got) == len(want) > 0
    for d, n, b in want:
        assert abs(got[d].distinct_plans - n) <= 0.05 * n
        assert got[d].plans_bytes == b


def test_wait_percentiles_have_the_requested_rank(spark, path):
    waits = load_tables(spark, path).wait_stats
    got = history.fleet_wait_percentiles(waits).collect()
    values = {}
    for r in waits.filter(F.col("waiting_tasks_count") > 0).select("wait_type", "wait_time_ms").collect():
        values.setdefault(r.wait_type, []).append(r.wait_time_ms)
    assert len(got) == len(values) > 0
    for r in got:
        v = values[r.wait_type]
        assert r.n == len(v)
        for p, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # The smallest value with at least p * n values at or below it.
            assert sum(1 for y in v if y <= x) >= p * len(v)
            assert sum(1 for y in v if y < x) < p * len(v)


# Two saved pages, made up for the test: a build list and a support calendar.
BUILDS_HTML = """<html><body>
<table><tr><td>intro</td></tr><tr><td>16.0.9.9</td></tr></table>
<table><tr><th>Build</th><th>Notes</th></tr>
  <tr><td> 16.0.4135.4 </td><td>CU14</td></tr><tr><td>16.0.4125.3</td><td>CU13</td></tr></table>
<table><tr><th>Build</th></tr><tr><td>15.0.4355</td></tr></table>
</body></html>"""
PRODUCTS_HTML = """<html><body>
<table><tr><td>a</td></tr></table><table><tr><td>b</td></tr></table>
<table><tr><th>Version</th><th>Release</th><th>Mainstream</th><th>Extended</th></tr>
  <tr><td>SQL Server 2019</td><td>2019</td><td>2025</td><td>2030</td></tr>
  <tr><td>SQL Server 2012</td><td>2012</td><td>n/a</td><td>2022</td></tr></table>
</body></html>"""


def test_release_lookups_from_made_up_pages(spark):
    pages = frame(spark, "release_pages", [
        {"page_id": 1, "url": "https://example.test/builds", "html": BUILDS_HTML},
        {"page_id": 2, "url": "https://example.test/products", "html": PRODUCTS_HTML}])
    cells = rp.html_table_cells(pages).filter("page_id = 1 AND table_idx = 1").collect()
    assert sorted((r.row_idx, list(r.cells)) for r in cells) == [
        (0, ["Build", "Notes"]), (1, [" 16.0.4135.4 ", "CU14"]), (2, ["16.0.4125.3", "CU13"])]
    assert sorted(tuple(r) for r in rp.latest_builds(pages).collect()) == [
        ("15", "15.0.4355.0"), ("16", "16.0.4135.4")]
    assert sorted(tuple(r) for r in rp.lifecycle_calendar(pages).collect()) == [
        ("SQL Server 2012", 2012, None, 2022), ("SQL Server 2019", 2019, 2025, 2030)]


def test_failed_passed_and_key_findings_split_the_findings(findings):
    failed = report.failed_checks(findings)
    passed = report.passed_checks(findings)
    assert failed.count() + passed.count() == findings.count()
    by_k = {}
    for r in failed.select(*K, "priority").collect():
        by_k.setdefault((r.instance_id, r.snapshot_ts), []).append(r.priority)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_k.values())
    keys = report.key_findings(failed, k=3)
    assert keys.count() == sum(min(3, len(p)) for p in by_k.values())
    assert keys.filter(F.col("priority") > 3).count() == 0


def test_score_history_and_failure_rates_by_brute_force(findings):
    rows = findings.select(*K, "check_key", "requires_attention", "current_state_impact",
                           "worst_case_impact").collect()
    cur, worst = {}, {}
    for r in rows:
        k = (r.instance_id, r.snapshot_ts)
        cur[k] = cur.get(k, 0) + r.current_state_impact
        worst[k] = worst.get(k, 0) + r.worst_case_impact
    score = {k: (None if worst[k] == 0 else math.floor(100 * (1 - cur[k] / worst[k]) + 0.5))
             for k in cur}
    hist = report.score_history(report.instance_score(findings)).collect()
    assert len(hist) == len(score)
    for r in hist:
        k = (r.instance_id, r.snapshot_ts)
        assert r.score == score[k]
        earlier = sorted(ts for (i, ts) in score if i == r.instance_id and ts < r.snapshot_ts)
        assert r.snapshot_rank == len(earlier) + 1
        prev = score[(r.instance_id, earlier[-1])] if earlier else None
        assert r.previous_score == prev
        assert r.change == (None if prev is None or r.score is None else r.score - prev)
    latest = {}
    for (i, ts) in score:
        latest[i] = max(latest.get(i, ts), ts)
    tally = {}
    for r in rows:
        if latest[r.instance_id] == r.snapshot_ts:
            n, f = tally.get(r.check_key, (0, 0))
            tally[r.check_key] = (n + 1, f + int(r.requires_attention))
    got = {r.check_key: (r.instances, r.failing, r.failure_rate)
           for r in report.fleet_check_failure_rates(findings).collect()}
    assert got == {c: (n, f, f / n) for c, (n, f) in tally.items()}


def test_grade_check_equals_the_audit_row(spark, path, findings):
    one = {(r.instance_id, r.snapshot_ts): r for r in
           jobs.grade_check(spark, path, "compat_level_mismatch").collect()}
    audit = findings.filter(F.col("check_key") == "compat_level_mismatch").collect()
    assert len(audit) > 0
    assert all(one[(r.instance_id, r.snapshot_ts)] == r for r in audit)


def test_written_results_read_back_match_the_audit(spark, path, findings):
    summary = {(r.instance_id, r.snapshot_ts): r for r in jobs.audit_results_write(spark, path).collect()}
    scores = {(r.instance_id, r.snapshot_ts): r.score
              for r in report.instance_score(findings).collect()}
    counts = {}
    for r in findings.select(*K, "requires_attention").collect():
        f, p = counts.get((r.instance_id, r.snapshot_ts), (0, 0))
        counts[(r.instance_id, r.snapshot_ts)] = (f + r.requires_attention, p + (not r.requires_attention))
    assert set(summary) == set(scores)
    for k, r in summary.items():
        assert (r.score, (r.failed_count, r.passed_count)) == (scores[k], counts.get(k, (0, 0)))


def test_ingest_counts_by_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    got = {r.table_name: r for r in jobs.snapshot_ingest_validation(spark, path).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW instances AS SELECT * FROM read_parquet('{path}/instances.parquet')")
    for name in schemas.TELEMETRY_TABLES:
        src = f"read_parquet('{path}/{name}.parquet')"
        keys = ", ".join(schemas.ROW_KEYS.get(name) or [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM {src}").fetchall()])
        read = con.sql(f"SELECT count(*) FROM {src}").fetchall()[0][0]
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {src})").fetchall()[0][0]
        kept = con.sql(f"""SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {src}) d
                           WHERE EXISTS (SELECT 1 FROM instances i WHERE i.instance_id = d.instance_id
                                         AND i.snapshot_ts = d.snapshot_ts)""").fetchall()[0][0] \
            if name != "instances" else distinct
        r = got[name]
        assert (r.rows_read, r.duplicate_rows, r.rows_kept) == (read, read - distinct, kept), name


def test_xml_evidence_holds_the_same_rows_as_the_json_evidence(spark, path):
    import json
    import xml.etree.ElementTree as ET
    from fleetcheck.config import AuditConfig
    from fleetcheck.operators.grading import evidence_xml, nest_evidence, violation_rows
    from fleetcheck.plans.audit import RULES_BY_KEY
    key = "compat_level_mismatch"
    v = RULES_BY_KEY[key].violations(load_tables(spark, path), AuditConfig())
    as_json = {(r.instance_id, r.snapshot_ts): r.evidence
               for r in nest_evidence(violation_rows(RULES_BY_KEY[key], v)).collect()}
    as_xml = {(r.instance_id, r.snapshot_ts): r.evidence_xml
              for r in evidence_xml(key, v).collect()}
    assert set(as_xml) == set(as_json) and len(as_xml) > 0
    for k, doc in as_xml.items():
        root = ET.fromstring(doc)
        assert root.tag == "CompatLevelMismatch"
        from_xml = sorted(tuple((c.tag, c.text) for c in row) for row in root)
        from_json = sorted(tuple((f, None if x is None else str(x)) for f, x in row.items())
                           for row in json.loads(as_json[k]))
        assert from_xml == from_json


def test_evidence_holds_every_violation(spark):
    from fleetcheck.operators.grading import nest_evidence
    import json
    rows = spark.range(5000).selectExpr(
        "1L as instance_id", "timestamp'2026-07-01' as snapshot_ts", "'large_heaps' as check_key",
        "'{\"database\":\"a\"}' as parent", "to_json(struct(id)) as row", "1L as mv")
    [finding] = nest_evidence(rows).collect()
    [database] = json.loads(finding.evidence)
    assert database["database"] == "a"
    assert sorted(r["id"] for r in database["objects"]) == list(range(5000))


def test_a_second_audit_in_one_session_sees_new_files(spark, path, tmp_path):
    import os
    import shutil
    folder = str(tmp_path / "export")
    for name in os.listdir(path):
        if name in ("instances.parquet", "configurations.parquet"):
            os.makedirs(f"{folder}/{name}")
            shutil.copyfile(f"{path}/{name}", f"{folder}/{name}/part-1.parquet")
    def audited():
        from fleetcheck.plans.audit import run_checks
        return run_checks(load_tables(spark, folder), keys=["remote_dac_off"]).select(
            "instance_id", "snapshot_ts").distinct().count()
    before = audited()
    later = spark.read.parquet(f"{path}/instances.parquet").selectExpr(
        "* except (instance_id)", "instance_id + 7000000 as instance_id").select(
        *spark.read.parquet(f"{path}/instances.parquet").columns)
    later.write.mode("append").parquet(f"{folder}/instances.parquet")
    spark.catalog.refreshByPath(folder)
    assert audited() == 2 * before


def test_an_export_without_a_declared_column_is_refused(spark, path, tmp_path):
    import pytest
    from fleetcheck.sources.tables import read_table
    spark.read.parquet(f"{path}/db_files.parquet").drop("size").write.parquet(str(tmp_path / "db_files.parquet"))
    with pytest.raises(ValueError, match="size bigint"):
        read_table(spark, str(tmp_path), "db_files")


def test_advice_and_report_document_follow_the_findings(spark, path, findings):
    from fleetcheck.operators import profile, report, settings
    t = load_tables(spark, path)
    rows = {(r.instance_id, r.snapshot_ts, r.check_key): r for r in findings.collect()}
    advice = report.remediation_advice(findings, settings.config_pivot(t.configurations)).collect()
    assert len(advice) == len(rows)
    for a in advice:
        r = rows[a.instance_id, a.snapshot_ts, a.check_key]
        assert a.effort == (3 if a.check_key in report.UPGRADES else r.recommendation_effort)
        assert a.risk == max(r.recommendation_risk, 2 if a.check_key in report.INSTANCE_WIDE else 0)
        assert a.needs_window == (r.requires_attention and a.check_key in report.MAINTENANCE_WINDOW)
        assert r.requires_attention or not a.investigate_first
    documents = report.report_document(findings, profile.instance_profile(t.instances)).collect()
    assert len(documents) == t.instances.count()
    for d in documents:
        own = [r for r in rows.values() if (r.instance_id, r.snapshot_ts) == (d.instance_id, d.snapshot_ts)]
        failed = sorted((r for r in own if r.requires_attention), key=lambda r: (
            -r.current_state_impact, r.recommendation_effort, r.recommendation_risk, r.check_key))
        passed = sorted((r for r in own if not r.requires_attention), key=lambda r: (-r.worst_case_impact, r.check_key))
        assert [f.check_key for f in d.failed] == [r.check_key for r in failed]
        assert d.passed == [r.check_key for r in passed]
