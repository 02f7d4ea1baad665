"""Query families, table access, redundant indexes, outliers, log patterns and the client's report pages."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from html import unescape
from xml.sax.saxutils import quoteattr

import pytest
from pyspark.sql import functions as F

from fleetcheck import jobs
from fleetcheck.functions.plan_contents import without_literals
from fleetcheck.functions.showplan import SHOWPLAN_NS
from fleetcheck.operators import error_log, object_checks, plan_cache, profile, report, settings
from fleetcheck.operators.client_report import client_report, escaped
from rows import SNAP, config_rows, frame, instance


@pytest.mark.parametrize("query, shape", [
    ("SELECT a1, [b 2], \"c 3\" FROM t WHERE x = 5 AND y = N'it''s 7'", "SELECT a1, [b 2], \"c 3\" FROM t WHERE x = ? AND y = ?"),
    ("x IN (1, 2.5,\n 0x1F, 'a')  AND @p1 = 1e5 ", "x IN (?) AND @p1 = ?"),
    ("VALUES (1, 'a'), (2, 'b')", "VALUES (?), (?)"),
    ("[?, ?] = #t1.c$2", "[?, ?] = #t1.c$2"),
    ("[a]]1] = ''", "[a]]1] = ?"),
    ("", ""),
])
def test_literals_leave_the_query(query, shape):
    assert without_literals(query) == shape


def _plan(handle, uses, *body, **more):
    text = f'<ShowPlanXML xmlns="{SHOWPLAN_NS[1:-1]}">{"".join(body)}</ShowPlanXML>'
    return {"plan_handle": handle, "usecounts": uses, "query_plan": text, "cacheobjtype": "Compiled Plan", "objtype": "Adhoc",
            "database_id": 5, "size_in_bytes": 10, **more}


def _statement(text):
    return f'<StmtSimple StatementText={quoteattr(text)}><Object Schema="[dbo]"/></StmtSimple>'


def test_families_gather_adhoc_plans(spark):
    one, two = _statement("select 1 from t"), _statement("select  'x' from t")
    plans = [_plan("a", 1, one), _plan("a", 1, one), _plan("b", 4, two), _plan("c", 1, one, database_id=6), _plan("d", 1, one, one),
             _plan("e", 1, one, objtype="Proc"), _plan("f", 1, '<Object Schema="[dbo]"/>'), _plan("g", 1, one, query_plan="<broken"),
             _plan("h", 1, one.replace("[dbo]", "[sys]")), _plan("i", 1, query_plan=None)]
    found = plan_cache.adhoc_query_families(frame(spark, "cached_plans", plans)).drop("instance_id", "snapshot_ts").collect()
    assert sorted(tuple(r) for r in found) == [(5, "select ? from t", 2, 1, 5, 20), (5, "select ? from t select ? from t", 1, 1, 1, 10),
                                               (6, "select ? from t", 1, 1, 1, 10)]


def test_tables_are_read_by_their_nearest_operator(spark):
    def read(operator, table, inner="", schema="[dbo]", lookup="0"):
        return (f'<RelOp PhysicalOp="{operator}"><IndexScan Lookup="{lookup}"><Object Schema="{schema}" Table="{table}"/></IndexScan>{inner}</RelOp>')
    outside = '<Object Schema="[dbo]" Table="outside"/>'
    scan = read("Table Scan", "t", read("Index Seek", "u"))
    plans = [_plan("a", 3, outside, scan, scan), _plan("a", 3, outside, scan, scan), _plan("b", 2, read("RID Lookup", "t"), read("Sort", "s", schema="[sys]")),
             _plan("c", 5, read("Clustered Index Seek", "u", lookup="1")), _plan("d", 9, "<RelOp/>"), _plan("e", 9, query_plan="")]
    found = plan_cache.plan_table_access(frame(spark, "cached_plans", plans)).drop("instance_id", "snapshot_ts").collect()
    assert sorted(tuple(r) for r in found) == [("", "[dbo]", "t", 2, 5, 3, 2), ("", "[dbo]", "u", 2, 8, 0, 5)]


def test_longer_and_equal_indexes_cover(spark):
    keys = {1: [1], 2: [1, 2], 3: [1, 2], 4: [2], 5: [2, 1], 6: [1, 2, 3], 7: [], 8: [3], 9: [3]}
    rows = [{"database_id": 5, "object_id": 1, "index_id": i, "index_name": f"i{i}", "index_type": 1 if i == 1 else 2, "is_disabled": i == 8,
             "key_column_ids": k, "partition_number": p, "page_count": 10} for i, k in keys.items() for p in (1, 2)]
    found = object_checks.redundant_indexes(frame(spark, "index_partitions", rows)).collect()
    assert sorted((r.index_id, r.covered_by, r.page_count) for r in found) == [(2, 6, 20), (3, 6, 20), (4, 5, 20)]


def test_outliers_need_a_majority(spark):
    later = SNAP + dt.timedelta(days=1)
    rows = [r for i, v in enumerate([1, 1, 2]) for r in config_rows({" A ": v, "b": i, "c": None if i else 1}, i)]
    rows += config_rows({"A": 7}, 2, later)
    found = settings.configuration_outliers(frame(spark, "configurations", rows)).collect()
    assert [tuple(r) for r in found] == [(2, later, "a", 7, 1, 3, 2)]


def test_messages_share_a_pattern(spark):
    texts = ["Login for 'Ann' from 10.0.0.1  failed", "LOGIN for 'bob 2' from 1.2.3.44 failed", "Login for 'Ann' from 10.0.0.1  failed", "it's file_3x", ""]
    rows = [{"instance_id": i % 2, "log_date": SNAP, "process_info": "p", "text": t} for i, t in enumerate(texts)]
    found = error_log.error_log_patterns(frame(spark, "error_log", rows)).collect()
    assert sorted((r.pattern, r.lines, r.instances) for r in found) == [("", 1, 1), ("it's #", 1, 1), ("login for '?' from #.#.#.# failed", 2, 2)]


def test_any_name_survives_escaping(spark):
    name = "<b>&amp; \"Müller's\" \U0001f600 東"
    page = spark.createDataFrame([(name,), (None,)], "name string").select(escaped("name")).collect()
    assert page[0][0].isascii() and "<" not in page[0][0] and unescape(page[0][0]) == name
    assert page[1][0] == ""


def _table(page):
    rows = re.search(r"<table>.*</table>", page)[0]
    return [[cell.text or "" for cell in row] for row in ET.fromstring(rows).iter("tr")]


def test_a_snapshot_without_findings_gets_a_page(spark, data_dir):
    findings = jobs.grade_check(spark, os.path.join(data_dir, "sf0.001")).filter(F.lit(False))
    servers = profile.instance_profile(frame(spark, "instances", [instance(server_name="<x>")]))
    page = client_report(findings, servers).first()
    assert (page.score, page.band, page.failed, page.passed) == (None, "Score unavailable", 0, 0)
    assert "&#60;x&#62;" in page.html and "No score" in page.html
