"""Evidence by database, the caller's own checks, corrected verdicts, episodes, forecasts and violation tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetcheck import jobs
from fleetcheck.config import AuditConfig
from fleetcheck.functions.showplan import SHOWPLAN_NS
from fleetcheck.operators import object_checks, plan_cache, report, tempdb_checks
from fleetcheck.operators.grading import evidence_truncation
from fleetcheck.plans.audit import run_checks, select_rules
from fleetcheck.sources import schemas
from fleetcheck.sources.tables import load_tables, read_table
from rows import SNAP, config_rows, database, frame, instance

K = ["instance_id", "snapshot_ts"]
NESTED = ["deprecated_type_columns", "fragmented_indexes", "large_heaps", "unindexed_foreign_keys"]


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def findings(t):
    return run_checks(t, own=[jobs.COMMAND_SHELL_ON]).cache()


def test_evidence_is_complete_and_nested_by_database(findings):
    assert evidence_truncation(findings).where("rows_left_out <> 0").count() == 0
    nested = findings.where(F.col("check_key").isin(NESTED) & (F.col("violation_count") > 0)).collect()
    assert {r.check_key for r in nested} == set(NESTED)
    for r in nested:
        databases = json.loads(r.evidence)
        assert sum(len(d["objects"]) for d in databases) == r.violation_count
        names = [str(d.get("database", d.get("database_id"))) for d in databases]
        assert len(set(names)) == len(names)
        assert not any("database" in o for d in databases for o in d["objects"])


def test_an_own_check_leaves_the_others_alone(t, findings):
    own = findings.where("check_key = 'xp_cmdshell_on'")
    assert own.count() == t.instances.count() - jobs._check_errors(t.instances, [jobs.COMMAND_SHELL_ON]).select(*K).distinct().count()
    on = (t.configurations.where("lower(trim(name)) = 'xp_cmdshell' and value_in_use <> 0").select(*K).distinct().collect())
    assert sorted(own.where("requires_attention").select(*K).collect()) == sorted(on)
    built_in = sorted(run_checks(t).collect(), key=str)
    assert sorted(findings.where("check_key <> 'xp_cmdshell_on'").collect(), key=str) == built_in
    with pytest.raises(ValueError):
        select_rules(own=[select_rules()[0]])


def test_corrected_grades_and_switched_off_checks(t):
    keys = ["mainstream_support_ended", "extended_support_ended", "tempdb_file_count", "fragmented_indexes"]
    rows = run_checks(t, AuditConfig(corrected=True, fragmentation_enabled=False), keys).collect()
    assert {r.check_key for r in rows} == set(keys[:3])
    impact = {"mainstream_support_ended": 2, "extended_support_ended": 3, "tempdb_file_count": 2}
    for r in rows:
        assert r.current_state_impact == (impact[r.check_key] if r.requires_attention else 0)


def test_corrected_trace_flags_and_key_columns(spark):
    flags = [(1117, 1, True), (1118, 1, False)]
    old = frame(spark, "instances", [instance(product_version="12.0.1.1", trace_flags=flags)])
    settings, catalog = frame(spark, "configurations", config_rows({"default trace enabled": 1})), frame(spark, "database_catalog", [database(2)])
    for corrected, growth in [(False, 1), (True, 0)]:
        assert tempdb_checks.tempdb_uneven_growth(old, settings, corrected).count() == growth
        assert tempdb_checks.tempdb_mixed_extents(old, settings, catalog, corrected).count() == 1
    key = dict(database_id=5, parent_object_id=1, referenced_object_id=1)
    keys = frame(spark, "foreign_keys", [{**key, "object_id": 9, "name": "a", "parent_column_ids": [1, 2]}, {**key, "object_id": 8, "name": "b", "parent_column_ids": [3]}])
    indexes = frame(spark, "index_partitions", [{"database_id": 5, "object_id": 1, "index_id": i, "key_column_ids": c} for i, c in [(1, [1]), (2, [])]])
    columns = frame(spark, "table_columns", [{"database_id": 5, "object_id": 1, "schema_name": "s", "table_name": "t", "column_id": i, "column_name": f"c{i}"} for i in (1, 2, 3)])
    found = object_checks.unindexed_foreign_keys(frame(spark, "database_catalog", [database(5)]), keys, indexes, columns, True)
    assert [r.fk_name for r in found.collect()] == ["b"]


def test_episodes_skip_gaps(spark):
    # One letter for each month: failed, passed, or no finding.
    def rows(history, check):
        return [(1, dt.datetime(2024, i, 1), check, c == "f", i) for i, c in enumerate(history, 1) if c != "-"]
    table = spark.createDataFrame(rows("pf-fpf", "a") + rows("pp", "b") + rows("f", "c"),
                                  "instance_id long, snapshot_ts timestamp_ntz, check_key string, requires_attention boolean, current_state_impact int")
    found = sorted((r.check_key, r.first_failed.month, r.last_failed.month, r.failed_snapshots, r.peak_impact, r.resolved_at and r.resolved_at.month)
                   for r in report.finding_episodes(table).collect())
    assert found == [("a", 2, 4, 2, 4, 5), ("a", 6, 6, 1, 6, None), ("c", 1, 1, 1, 1, None)]


def test_identity_columns_run_out(spark):
    later = SNAP + dt.timedelta(days=10)
    def column(i, value, ts=SNAP, size=4):
        return {"snapshot_ts": ts, "database_id": 5, "object_id": 1, "column_id": i, "schema_name": "s", "table_name": "t", "column_name": f"c{i}",
                "is_identity": True, "identity_last_value": None if value is None else Decimal(value), "max_length": size}
    columns = frame(spark, "table_columns", [column(1, 100), column(1, 1100, later), column(2, 5), column(3, 7), column(3, 7, later),
                                             column(4, 200, size=1), column(4, 300, later, 1), column(5, None), column(5, 9, later)])
    catalog = frame(spark, "database_catalog", [database(5), {**database(5), "snapshot_ts": later}])
    found = {r.column_id: (r.growth_per_day, r.days_left) for r in object_checks.identity_exhaustion_forecast(catalog, columns).collect()}
    assert found == {1: (100.0, (2**31 - 1 - 1100) / 100), 4: (10.0, 0.0)}


def test_missing_indexes_count_once_for_each_plan(spark):
    def plan(impact, *indexes):
        groups = "".join(f'<MissingIndexGroup Impact="{impact}"><MissingIndex Database="[d]" Schema="[s]" Table="[{t}]"><ColumnGroup Usage="EQUALITY">'
                         + "".join(f'<Column Name="{c}"/>' for c in columns) + "</ColumnGroup></MissingIndex></MissingIndexGroup>" for t, columns in indexes)
        return f'<ShowPlanXML xmlns="{SHOWPLAN_NS[1:-1]}"><Object Schema="[dbo]"/><MissingIndexes>{groups}</MissingIndexes></ShowPlanXML>'
    def row(handle, uses, text):
        return {"plan_handle": handle, "usecounts": uses, "query_plan": text, "cacheobjtype": "Compiled Plan", "objtype": "Adhoc"}
    plans = [row("a", 10, plan("50", ("t", "ba"), ("t", "ab"))), row("a", 10, plan("50", ("t", "ba"))), row("b", 3, plan("x", ("t", "ab"), ("u", "a"))),
             row("c", 1, "<broken"), row("d", 1, None)]
    found = plan_cache.missing_index_suggestions(frame(spark, "cached_plans", plans))
    assert sorted((r.table_name, r.equality_columns, r.included_columns, r.plans, r.executions, r.max_impact, r.benefit) for r in found.collect()) == [
        ("[t]", "a,b", "", 2, 13, 50.0, 5.0), ("[u]", "a", "", 1, 3, 0.0, 0.0)]


def test_one_file_without_a_column_fails_the_read(spark, data_dir, tmp_path):
    files = read_table(spark, os.path.join(data_dir, "sf0.001"), "db_files").coalesce(1)
    for part in (files, files):
        part.write.mode("append").parquet(f"{tmp_path}/db_files")
    assert read_table(spark, str(tmp_path), "db_files").count() == 2 * files.count()
    files.drop("size").write.mode("append").parquet(f"{tmp_path}/db_files")
    with pytest.raises(ValueError, match="size"):
        read_table(spark, str(tmp_path), "db_files")


def test_evidence_documents_of_a_whole_export(spark, tmp_path):
    rows = {"instances": [instance()], "database_catalog": [database(5, "shop", is_auto_close_on=True)]}
    for name in schemas.DDL:
        frame(spark, name, rows.get(name, [])).write.parquet(str(tmp_path / name))
    found = {r.check_key: json.loads(r.evidence) for r in jobs.nest_evidence(spark, str(tmp_path)).collect()}
    assert len(found["auto_close_on"]) == 1 and "auto_shrink_on" not in found
