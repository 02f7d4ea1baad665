"""Plan pattern evaluation on minimal showplan fragments (made up for tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcheck.functions.showplan import FLAG_ORDER, plan_flag_string
from fleetcheck.operators import plan_cache as pc
from rows import frame

WRAP = ('<ShowPlanXML xmlns="http://schemas.microsoft.com/sqlserver/2004/07/showplan">'
        '<Object Schema="[dbo]"/>{}</ShowPlanXML>')

SCAN_LIKE = ('<RelOp><IndexScan><Predicate><ScalarOperator><Intrinsic FunctionName="like">'
             '<Const ConstValue="{}"/></Intrinsic></ScalarOperator></Predicate></IndexScan></RelOp>')
SEEK_KEYS = ('<SeekPredicates><SeekPredicateNew><SeekKeys><Prefix><RangeColumns><ColumnReference/>'
             '</RangeColumns></Prefix></SeekKeys></SeekPredicateNew></SeekPredicates>')

FRAGMENTS = [
    ({"plans_clustered_index_scan"}, '<RelOp PhysicalOp="Clustered Index Scan"/>'),
    ({"plans_index_scan"}, '<RelOp PhysicalOp="Index Scan"/>'),
    ({"plans_table_scan"}, '<RelOp PhysicalOp="Table Scan"/>'),
    ({"plans_lookup"}, '<IndexScan Lookup="1"/>'),
    ({"plans_rid_lookup"}, '<RelOp PhysicalOp="RID Lookup"/>'),
    ({"plans_table_spool"}, '<RelOp PhysicalOp="Table Spool"/>'),
    ({"plans_index_spool"}, '<RelOp PhysicalOp="Index Spool"/>'),
    ({"plans_missing_index"}, "<MissingIndexes/>"),
    ({"plans_sort"}, '<RelOp PhysicalOp="Sort"/>'),
    ({"plans_implicit_conversion", "plans_warning"}, "<Warnings><PlanAffectingConvert/></Warnings>"),
    ({"plans_user_function"}, "<UserDefinedFunction/>"),
    ({"plans_remote_query"}, '<RelOp PhysicalOp="Remote Scan"/>'),
    ({"plans_compile_memory_exceeded"},
     '<StmtSimple StatementOptmEarlyAbortReason="MemoryLimitExceeded"/>'),
    ({"plans_table_variable"}, '<Object Table="[@t]"/><ColumnReference Table="@t"/>'),
    ({"plans_table_variable"}, '<Object Table="[@t]"/>' + SEEK_KEYS),
    ({"plans_warning"}, "<Warnings><SpillToTempDb/></Warnings>"),
    ({"plans_nonsargable_function"},
     '<RelOp><IndexScan><Predicate><ScalarOperator><Compare><ScalarOperator>'
     '<Intrinsic FunctionName="upper"/></ScalarOperator></Compare></ScalarOperator></Predicate>'
     '</IndexScan></RelOp>'),
    ({"plans_nonsargable_join"},
     '<RelOp LogicalOp="Inner Join"/><RelOp><ScalarOperator ScalarString="[Expr1001]"/></RelOp>'),
    ({"plans_leading_wildcard_like"}, SCAN_LIKE.format("N'%x'")),
    ({"plans_leading_wildcard_like"},
     '<RelOp><IndexScan><Predicate><ScalarOperator><Intrinsic FunctionName="like"/>'
     "</ScalarOperator></Predicate></IndexScan></RelOp><Const ConstValue=\"'%x'\"/>"),
    (set(), SCAN_LIKE.format("'x%'")),
    (set(), '<Warnings NoJoinPredicate="1"/>'),
    (set(), '<IndexScan Lookup="true"/>'),
    (set(), '<Object Table="[@t]"/>'),
    (set(), '<ScalarOperator><Intrinsic FunctionName="upper"/></ScalarOperator>'),
]


def flags_of(text):
    s = plan_flag_string(text)
    return None if s is None else {k for k, c in zip(FLAG_ORDER, s) if c == "1"}


@pytest.mark.parametrize("expected,fragment", FRAGMENTS)
def test_fragment_sets_exactly_its_flags(expected, fragment):
    assert flags_of(WRAP.format(fragment)) == expected | {"user_object"}


def test_bad_documents_never_qualify():
    good = WRAP.format('<RelOp PhysicalOp="Sort"/>')
    assert flags_of(good[:-5]) is None                      # truncated
    assert flags_of(good + "garbage") is None               # text after the root
    assert flags_of(None) is None
    prefixed = good.replace("<ShowPlanXML xmlns=", "<p:ShowPlanXML xmlns:p=").replace(
        "</ShowPlanXML>", "</p:ShowPlanXML>")
    assert "user_object" not in flags_of(prefixed)
    sys_only = good.replace('Schema="[dbo]"', 'Schema="[sys]"')
    assert "user_object" not in flags_of(sys_only)


def test_both_engines_agree_on_fragments_and_bad_xml(spark):
    docs = [WRAP.format(f) for _, f in FRAGMENTS]
    docs += [docs[0][:-7], docs[1] + "<!-- x -->junk", None,
             docs[2].replace('Schema="[dbo]"', 'Schema="[sys]"')]
    rows = [{"plan_handle": f"h{i}", "cacheobjtype": "Compiled Plan", "objtype": "Adhoc",
             "usecounts": 1, "size_in_bytes": 10, "query_plan": d} for i, d in enumerate(docs)]
    rows.append({"plan_handle": "trigger", "cacheobjtype": "Compiled Plan", "objtype": "Trigger",
                 "usecounts": 1, "size_in_bytes": 10, "query_plan": docs[0]})
    cp = frame(spark, "cached_plans", rows)
    a = pc.plan_features(cp).orderBy("plan_handle").collect()
    b = pc.plan_features(cp, engine="xpath").orderBy("plan_handle").collect()
    assert a == b
    assert len(a) == sum(1 for e, _ in FRAGMENTS if e)


def test_plan_counts_count_each_plan_once(spark):
    doc = WRAP.format('<RelOp PhysicalOp="Sort"/><RelOp PhysicalOp="Sort"/>')
    rows = [{"plan_handle": h, "cacheobjtype": "Compiled Plan Stub", "objtype": "Proc",
             "usecounts": 1, "size_in_bytes": 10, "query_plan": doc} for h in ["a", "a", "b"]]
    counts = pc.plan_counts(frame(spark, "cached_plans", rows))
    assert pc.plans_check(counts, "plans_sort").collect()[0].plan_count == 2
    assert pc.plans_check(counts, "plans_index_scan").count() == 0
