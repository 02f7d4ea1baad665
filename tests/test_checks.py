"""Boundary cases of the checks, on small hand-built inputs (values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fleetcheck.operators import (database_checks as dc, grading, instance_checks as ic,
                                  object_checks as oc, profile, report, support_checks as sc,
                                  tempdb_checks as tc)
from rows import SNAP, config_rows, database, frame, instance


def cfg(spark, settings, **kw):
    return frame(spark, "configurations", config_rows(settings, **kw))


def test_affinity_overlap_reads_32_bit_masks(spark):
    rows = (config_rows({"affinity mask": 3, "affinity I/O mask": 2}, instance_id=1)
            + config_rows({"affinity mask": 1, "affinity I/O mask": 2}, instance_id=2)
            + config_rows({"affinity mask": 1, "affinity I/O mask": 2, "affinity64 mask": 4,
                           "affinity64 I/O mask": 4}, instance_id=3))
    df = frame(spark, "configurations", rows)
    assert [r.instance_id for r in ic.affinity_overlap(df).collect()] == [1]
    assert sorted(r.instance_id for r in ic.affinity_overlap(df, corrected=True).collect()) == [1, 3]


def test_cost_threshold_boundary_and_name_matching(spark):
    rows = (config_rows({"cost threshold for parallelism": 5}, instance_id=1)
            + config_rows({"COST THRESHOLD FOR PARALLELISM  ": 6}, instance_id=2)
            + config_rows({" Cost Threshold For Parallelism": 4}, instance_id=3))
    got = ic.low_cost_threshold(frame(spark, "configurations", rows)).collect()
    assert sorted((r.instance_id, r.current_value) for r in got) == [(1, 5), (3, 4)]


def test_adhoc_ratio_rounds_half_up(spark):
    def plans(iid, adhoc):
        return [{"instance_id": iid, "plan_handle": "a", "cacheobjtype": "Compiled Plan",
                 "objtype": "Adhoc", "usecounts": 1, "size_in_bytes": adhoc},
                {"instance_id": iid, "plan_handle": "b", "cacheobjtype": "Compiled Plan",
                 "objtype": "Proc", "usecounts": 9, "size_in_bytes": 1000 - adhoc},
                # a copied export row must not count twice
                {"instance_id": iid, "plan_handle": "b", "cacheobjtype": "Compiled Plan",
                 "objtype": "Proc", "usecounts": 9, "size_in_bytes": 1000 - adhoc}]
    cp = frame(spark, "cached_plans", plans(1, 504) + plans(2, 505))
    c = frame(spark, "configurations",
              config_rows({"optimize for ad hoc workloads": 0}, instance_id=1)
              + config_rows({"optimize for ad hoc workloads": 0}, instance_id=2))
    got = ic.adhoc_cache_bloat(cp, c).collect()
    assert [(r.instance_id, float(r.adhoc_ratio)) for r in got] == [(2, 0.51)]


def test_maxdop_recommendation_table(spark):
    cases = [(16, 1, 4, 4), (16, 1, 12, 8), (12, 2, 12, 8), (16, 2, 16, 16), (16, 2, 17, 8),
             (16, 2, 40, 16), (9, 1, 4, None)]
    df = spark.createDataFrame([c[:3] for c in cases], "major int, n int, lp int")
    got = df.select(ic.recommended_maxdop(F.col("major"), F.col("n"), F.col("lp")).alias("r")).collect()
    assert [r.r for r in got] == [c[3] for c in cases]


def test_max_memory_band(spark):
    inst = frame(spark, "instances", [instance(instance_id=i) for i in (1, 2, 3)])
    c = frame(spark, "configurations",
              config_rows({"max server memory (MB)": 38475}, instance_id=1)
              + config_rows({"max server memory (MB)": 48097}, instance_id=2)
              + config_rows({"max server memory (MB)": 40000}, instance_id=3))
    band = {r.instance_id: r for r in ic.max_memory_band(c, inst).collect()}
    assert (band[1].low_mb, band[1].recommended_mb) == (38476, 48096)
    assert sorted(r.instance_id for r in ic.max_memory_out_of_range(c, inst).collect()) == [1, 2]


def test_numa_imbalance_connections(spark):
    nodes = [{"node_id": 0, "memory_node_id": 0, "node_state_desc": "ONLINE", "cpu_count": 4,
              "online_scheduler_count": 4, "active_worker_count": 10, "avg_load_balance": 1},
             {"node_id": 1, "memory_node_id": 1, "node_state_desc": "ONLINE", "cpu_count": 4,
              "online_scheduler_count": 4, "active_worker_count": 10, "avg_load_balance": 1},
             {"node_id": 64, "memory_node_id": 0, "node_state_desc": "ONLINE DAC", "cpu_count": 1,
              "online_scheduler_count": 1, "active_worker_count": 1, "avg_load_balance": 1}]
    conns = ([{"session_id": i, "node_affinity": 0, "is_collector": False} for i in range(30)]
             + [{"session_id": 100 + i, "node_affinity": 1, "is_collector": False} for i in range(10)])
    inst = frame(spark, "instances", [instance(os_nodes=nodes, connections=conns)])
    got = ic.numa_imbalance(inst).collect()
    assert {r.load_type for r in got} == {"connections"}
    by_node = {r.memory_node_id: r for r in got}
    assert (by_node[0].load_pct, by_node[1].load_pct) == (75.0, 25.0)
    assert (by_node[0].utilization_pct, by_node[1].utilization_pct) == (150.0, 50.0)


def test_crash_dump_window_is_strict(spark):
    dumps = [{"filename": "old", "creation_time": SNAP - dt.timedelta(days=30)},
             {"filename": "new", "creation_time": SNAP - dt.timedelta(days=30) + dt.timedelta(seconds=1)},
             {"filename": "new", "creation_time": SNAP - dt.timedelta(days=30) + dt.timedelta(seconds=1)}]
    inst = frame(spark, "instances", [instance(memory_dumps=dumps)])
    assert [r.filename for r in ic.recent_crash_dumps(inst).collect()] == ["new"]


def test_database_options_skip_model_and_snapshots(spark):
    cat = frame(spark, "database_catalog", [
        database(3, "model", is_auto_create_stats_on=False),
        database(7, "snap", source_database_id=6, is_auto_create_stats_on=False),
        database(8, "bad", is_auto_create_stats_on=False),
        database(9, "unknown", is_auto_create_stats_on=None)])
    assert [r.database for r in dc.auto_create_stats_off(cat).collect()] == ["bad"]


def test_database_inaccessible_needs_no_running_request(spark):
    cat = frame(spark, "database_catalog", [database(5, state_desc="SUSPECT", state=4),
                                            database(6, state_desc="SUSPECT", state=4)])
    inst = frame(spark, "instances", [instance(requests=[
        {"session_id": 60, "database_id": 6, "blocking_session_id": 0}])])
    assert [r.database_id for r in dc.database_inaccessible(cat, inst).collect()] == [5]


def test_statistics_never_updated(spark):
    cat = frame(spark, "database_catalog", [database(5, is_auto_update_stats_on=False),
                                            database(6, is_auto_update_stats_on=False)])
    stats = frame(spark, "object_stats", [
        {"database_id": 6, "object_id": 1, "stats_id": 1, "name": "s",
         "last_updated": SNAP - dt.timedelta(days=3)}])
    assert [r.database_id for r in dc.statistics_never_updated(cat, stats).collect()] == [5]


def test_deprecated_columns_repeat_per_alias_type(spark):
    types = [{"system_type_id": 35, "user_type_id": 35, "name": "text"},
             {"system_type_id": 35, "user_type_id": 300, "name": "legacy_text"}]
    cat = frame(spark, "database_catalog", [database(5, types=types)])
    cols = frame(spark, "table_columns", [
        {"database_id": 5, "object_id": 1, "schema_name": "dbo", "table_name": "t", "column_id": 1,
         "column_name": "body", "system_type_id": 35, "user_type_id": 35, "max_length": 16,
         "is_identity": False}])
    assert oc.deprecated_type_columns(cat, cols).count() == 2
    assert oc.deprecated_type_columns(cat, cols, corrected=True).count() == 1


def _fk_case(spark, key_names, index_names):
    names = sorted(set(key_names) | set(index_names))
    ids = {n: i + 1 for i, n in enumerate(names)}
    cat = frame(spark, "database_catalog", [database(5)])
    cols = frame(spark, "table_columns", [
        {"database_id": 5, "object_id": 10, "schema_name": "dbo", "table_name": "child",
         "column_id": ids[n], "column_name": n, "system_type_id": 56, "user_type_id": 56,
         "max_length": 4, "is_identity": False} for n in names])
    fks = frame(spark, "foreign_keys", [
        {"database_id": 5, "object_id": 99, "name": "fk", "parent_object_id": 10,
         "referenced_object_id": 20, "parent_column_ids": [ids[n] for n in key_names]}])
    parts = frame(spark, "index_partitions", [
        {"database_id": 5, "object_id": 10, "index_id": 2, "index_name": "ix", "index_type": 2,
         "is_disabled": False, "key_column_ids": [ids[n] for n in index_names],
         "partition_number": 1, "row_count": 1, "page_count": 1}] if index_names else [])
    return cat, fks, parts, cols


def test_foreign_key_prefix_rules(spark):
    cases = [(["a", "b"], ["a", "b", "c"], 0), (["a", "b"], ["a"], 0), (["a", "b"], ["b", "a"], 1),
             (["a", "b"], [], 1), (["Cust"], ["CustName"], 0)]
    for key, index, expected in cases:
        args = _fk_case(spark, key, index)
        assert oc.unindexed_foreign_keys(*args).count() == expected, (key, index)
    args = _fk_case(spark, ["Cust"], ["CustName"])
    assert oc.unindexed_foreign_keys(*args, corrected=True).count() == 1


def test_large_heaps_threshold(spark):
    cat = frame(spark, "database_catalog", [database(5)])
    parts = frame(spark, "index_partitions", [
        {"database_id": 5, "object_id": o, "index_id": 0, "index_type": 0, "is_disabled": False,
         "key_column_ids": [], "partition_number": p, "row_count": rows, "page_count": 1}
        for o, p, rows in [(1, 1, 100000), (1, 2, 100000), (2, 1, 100000), (2, 2, 100001)]])
    cols = frame(spark, "table_columns", [])
    got = oc.large_heaps(cat, parts, cols).collect()
    assert [(r.object_id, r.row_count) for r in got] == [(2, 200001)]
    totals = oc.heap_row_totals(frame(spark, "database_catalog", [database(5), database(6)]), parts)
    assert sorted((r.database_id, r.total_rows, r.heap_rows) for r in totals.collect()) == [
        (5, 400001, 400001), (6, 0, 0)]


def test_identity_and_sequence_thresholds(spark):
    types = [{"system_type_id": 48, "user_type_id": 48, "name": "tinyint"}]
    cat = frame(spark, "database_catalog", [database(5, types=types, sequences=[
        {"schema_name": "dbo", "name": "s1", "current_value": D(80004), "maximum_value": D(100000), "is_cycling": False},
        {"schema_name": "dbo", "name": "s2", "current_value": D(80006), "maximum_value": D(100000), "is_cycling": False},
        {"schema_name": "dbo", "name": "s3", "current_value": D(99999), "maximum_value": D(100000), "is_cycling": True},
        {"schema_name": "dbo", "name": "s4", "current_value": D(1), "maximum_value": D(0), "is_cycling": False}])])
    cols = frame(spark, "table_columns", [
        {"database_id": 5, "object_id": o, "schema_name": "dbo", "table_name": f"t{o}", "column_id": 1,
         "column_name": "id", "system_type_id": 48, "user_type_id": 48, "max_length": 1,
         "is_identity": True, "identity_last_value": D(v)} for o, v in [(1, 204), (2, 205)]])
    got = oc.identity_near_overflow(cat, cols).collect()
    assert [(r.quoted_column, float(r.pct_used)) for r in got] == [("[dbo].[t2].[id]", 80.08)]
    seq = oc.sequence_near_overflow(cat).collect()
    assert [(r.quoted_sequence, float(r.pct_used)) for r in seq] == [("[dbo].[s2]", 80.01)]


def test_fragmentation_thresholds(spark):
    cat = frame(spark, "database_catalog", [database(5)])
    parts = frame(spark, "index_partitions", [
        {"database_id": 5, "object_id": o, "index_id": 1, "index_name": f"ix{o}", "index_type": 1,
         "is_disabled": False, "key_column_ids": [1], "partition_number": 1, "row_count": 1,
         "page_count": pages, "avg_fragmentation_in_percent": frag}
        for o, pages, frag in [(1, 1000, 99.0), (2, 1001, 70.0), (3, 1001, 70.1)]])
    assert [r.object_id for r in oc.fragmented_indexes(cat, parts).collect()] == [3]


def test_tempdb_file_count_labels(spark):
    cases = {1: (4, 4, None), 2: (4, 2, "too few"), 3: (4, 6, "too many"),
             4: (16, 10, "not a multiple of 4"), 5: (16, 12, None)}
    insts, files = [], []
    for iid, (cpus, nfiles, _) in cases.items():
        scheds = [{"scheduler_id": s, "parent_node_id": 0, "status": "VISIBLE ONLINE",
                   "is_online": True, "load_factor": 1} for s in range(cpus)]
        insts.append(instance(instance_id=iid, schedulers=scheds))
        files += [{"instance_id": iid, "database_id": 2, "database_name": "tempdb", "file_id": f,
                   "name": f"t{f}", "physical_name": f"T:\\t{f}.mdf", "type": 0,
                   "type_desc": "ROWS", "size": 1024} for f in range(nfiles)]
    got = {r.instance_id: r.risk_label for r in
           tc.tempdb_file_count(frame(spark, "db_files", files), frame(spark, "instances", insts)).collect()}
    assert got == {2: "too few", 3: "too many", 4: "not a multiple of 4", 5: None}


def test_plan_grade_bands(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (30,), (31,)], "m long")
    g = grading.plan_bands(F.when(F.col("m") > 0, 1).otherwise(0), F.col("m"))
    assert [r.c for r in df.select(g.current.alias("c")).collect()] == [0, 1, 2, 2, 3]


def test_build_compared_as_text(spark):
    html = ("<table><tr><th>v</th></tr></table><table><tr><th>Build</th></tr>"
            "<tr><td> 16.0.1000.6 </td></tr></table>")
    pages = frame(spark, "release_pages", [{"page_id": 1, "url": "https://x.test/builds", "html": html}])
    inst = frame(spark, "instances", [instance(product_version="16.0.999.1")])
    assert sc.build_outdated(inst, pages).count() == 0
    assert sc.build_outdated(inst, pages, corrected=True).count() == 1


def test_support_grades(spark):
    rows = "".join(f"<tr><td>SQL Server {v}</td><td>2000</td><td>{m}</td><td>{e}</td></tr>"
                   for v, m, e in [("2019", 2028, 2033), ("2017", 2023, 2028), ("2016", 2017, 2022)])
    html = ("<table><tr><td>a</td></tr></table><table><tr><td>b</td></tr></table>"
            f"<table><tr><th>Version</th></tr>{rows}</table>")
    pages = frame(spark, "release_pages", [{"page_id": 2, "url": "https://x.test/products", "html": html}])
    snap = dt.datetime(2024, 6, 1)
    inst = frame(spark, "instances", [
        instance(instance_id=i, snapshot_ts=snap,
                 version_banner=f"Microsoft SQL Server {v} (RTM) - x (X64) on W <X64>")
        for i, v in [(1, "2019"), (2, "2017"), (3, "2016")]])
    g = {r.instance_id: r.support_grade for r in sc.support_rows(inst, pages).collect()}
    assert g == {1: 3, 2: 3, 3: 0}
    assert [r.instance_id for r in sc.mainstream_support_ended(inst, pages).collect()] == [2, 3]
    assert [r.instance_id for r in sc.extended_support_ended(inst, pages).collect()] == [3]


def test_score_and_failed_share(spark):
    f = spark.createDataFrame(
        [(1, SNAP, "a", "A", True, 3, 3, 1, 1, 1, None, "Production"),
         (1, SNAP, "b", "B", True, 3, 1, 1, 1, 1, None, "Production"),
         (1, SNAP, "c", "C", False, 2, 0, 0, 0, 0, None, "Production")],
        "instance_id bigint, snapshot_ts timestamp_ntz, check_key string, title string, "
        "requires_attention boolean, worst_case_impact int, current_state_impact int, "
        "recommendation_effort int, recommendation_risk int, violation_count bigint, "
        "evidence string, responsible_team string")
    assert report.instance_score(f).collect()[0].score == 50
    failed = report.failed_checks(f).collect()
    assert [(r.priority, r.check_key, r.score_impact, r.impact) for r in failed] == [
        (1, "a", 38, "High"), (2, "b", 13, "Low")]


def test_score_bands(spark):
    s = spark.createDataFrame([(1, SNAP, v) for v in (85, 84, 69, 49, None)],
                              "instance_id bigint, snapshot_ts timestamp_ntz, score int")
    assert [r.band for r in report.score_band(s).collect()] == [
        "Healthy", "Acceptable", "Needs Attention", "Critical", "Score unavailable"]


def test_top_waits_keeps_first_95_percent(spark):
    waits = frame(spark, "wait_stats", [
        {"is_database_level": False, "wait_type": w, "waiting_tasks_count": 1, "wait_time_ms": ms,
         "signal_wait_time_ms": 0}
        for w, ms in [("A", 600), ("B", 300), ("C", 50), ("D", 50), ("SLEEP_TASK", 10**6)]])
    inst = frame(spark, "instances", [instance()])
    got = profile.top_waits(waits, inst).orderBy("rank").collect()
    assert [r.wait_type for r in got] == ["A", "B", "C"]


def test_percent_hundredths_rounds_the_exact_quotient(spark):
    from fleetcheck.functions.columns import percent_hundredths
    cases = [(2081233776, 2147483647, 9691),   # 96.91499997...: one rounding, not two
             (1, 4000, 3), (-1, 4000, -3), (1, -4000, -3),  # exact halves go away from zero
             (1, 8000, 1), (0, 5, 0), (9223372036854775808, 9223372036854775807, 10000),
             (5, 0, None)]
    df = spark.createDataFrame([(D(v), D(m)) for v, m, _ in cases], "v decimal(38,0), m decimal(38,0)")
    got = [r.h for r in df.select(percent_hundredths(F.col("v"), F.col("m")).alias("h")).collect()]
    assert [None if g is None else int(g) for g in got] == [h for _, _, h in cases]


def test_identity_share_is_not_rounded_twice(spark):
    types = [{"system_type_id": 56, "user_type_id": 56, "name": "int"}]
    cat = frame(spark, "database_catalog", [database(5, types=types)])
    cols = frame(spark, "table_columns", [
        {"database_id": 5, "object_id": 1, "schema_name": "dbo", "table_name": "t", "column_id": 1,
         "column_name": "id", "system_type_id": 56, "user_type_id": 56, "max_length": 4,
         "is_identity": True, "identity_last_value": D(2081233776)}])
    got = oc.identity_near_overflow(cat, cols).collect()
    assert [str(r.pct_used) for r in got] == ["96.91"]


def test_session_options_pivot_each_option_by_name(spark):
    opts = [{"set_option": "ansi_nulls", "value": "SET"}, {"set_option": "TEXTSIZE", "value": "2147483647"},
            {"set_option": "isolation level", "value": "read committed"},
            {"set_option": "ARITHABORT", "value": "SET"}, {"set_option": "ARITHABORT", "value": "NOT SET"}]
    cat = frame(spark, "database_catalog", [database(5, user_options=opts)])
    inst = frame(spark, "instances", [instance(connections=[
        {"session_id": 1, "node_affinity": 0, "net_transport": "TCP", "protocol_type": "TSQL",
         "is_collector": True}])])
    (r,) = profile.session_options(cat, inst).collect()
    assert (r.ansi_nulls, r.textsize, r.isolation_level, r.arithabort, r.quoted_identifier,
            r.net_transport) == ("SET", "2147483647", "read committed", "SET", None, "TCP")
