"""Showplan XML patterns: their XPath definitions and a one-parse evaluator.

`PLAN_PATTERNS` defines each plan check as an XPath 1.0 expression.  Two
evaluators implement them:

* `read_plan` (used by the jobs) parses a document once with the
  standard library's expat parser and tests all patterns in one walk,
  matching elements by local name in the showplan namespace.  A malformed,
  truncated or differently-namespaced document yields no flags and never
  fails the job.  It runs as an Arrow-batched pandas UDF.
* `xpath_flags` uses Spark's built-in XPath functions behind a
  well-formedness guard.  Spark re-parses the document for every XPath call
  (five parses per plan here) and raises on malformed XML, which measured
  about ten times slower; it is kept as an independent cross-check of the
  evaluator in tests.
"""

from __future__ import annotations

import json
import math
import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Ship the evaluator to Python workers by value (standard library only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pattern of each plan check, as Spark XPath 1.0 expressions, in check order.
PLAN_PATTERNS = {
    "plans_clustered_index_scan": '//RelOp[@PhysicalOp="Clustered Index Scan"]',
    "plans_index_scan": '//RelOp[@PhysicalOp="Index Scan"]',
    "plans_table_scan": '//RelOp[@PhysicalOp="Table Scan"]',
    "plans_lookup": '//IndexScan[@Lookup="1"]',
    "plans_rid_lookup": '//RelOp[@PhysicalOp="RID Lookup"]',
    "plans_table_spool": '//RelOp[@PhysicalOp="Table Spool"]',
    "plans_index_spool": '//RelOp[@PhysicalOp="Index Spool"]',
    "plans_missing_index": "//MissingIndexes",
    "plans_sort": '//RelOp[@PhysicalOp="Sort"]',
    "plans_implicit_conversion": "//PlanAffectingConvert",
    "plans_user_function": "//UserDefinedFunction",
    "plans_remote_query": '//RelOp[contains(@PhysicalOp,"Remote")]',
    "plans_compile_memory_exceeded":
        '//StmtSimple[@StatementOptmEarlyAbortReason="MemoryLimitExceeded"]',
    "plans_table_variable":
        '//Object[contains(@Table,"@")] and (//Object[starts-with(@Table,"[@")]/../SeekPredicates'
        '/SeekPredicateNew/SeekKeys/Prefix/RangeColumns/ColumnReference'
        ' or //ColumnReference[starts-with(@Table,"@")])',
    "plans_warning": "//Warnings/*",
    "plans_nonsargable_function":
        "//RelOp/IndexScan/Predicate/ScalarOperator/Compare/ScalarOperator"
        "/descendant-or-self::ScalarOperator[Intrinsic/@FunctionName or IF]",
    "plans_nonsargable_join":
        '//RelOp[contains(@LogicalOp,"Join")] and //RelOp//ScalarOperator[contains(@ScalarString,"Expr")]',
    "plans_leading_wildcard_like":
        "//RelOp/IndexScan/Predicate/ScalarOperator/descendant-or-self::ScalarOperator"
        '/Intrinsic[@FunctionName="like"] and '
        '//Const[substring(@ConstValue,2+number(starts-with(@ConstValue,"N")),1)="%"]',
}

# A plan is audited only if it touches a user object.
USER_OBJECT = '//Object[@Schema!="[sys]"]'

ELIGIBLE_CACHE_TYPES = ["Compiled Plan", "Compiled Plan Stub"]
ELIGIBLE_OBJECT_TYPES = ["Adhoc", "Prepared", "Proc"]

# The JDK's XPath compiler accepts about 100 operators per expression, so the
# flags are evaluated in a few packs; each pack parses the document once.
PACKS = [
    ["user_object", "plans_clustered_index_scan", "plans_index_scan", "plans_table_scan",
     "plans_lookup", "plans_rid_lookup"],
    ["plans_table_spool", "plans_index_spool", "plans_missing_index", "plans_sort",
     "plans_implicit_conversion"],
    ["plans_user_function", "plans_remote_query", "plans_compile_memory_exceeded",
     "plans_table_variable", "plans_warning"],
    ["plans_nonsargable_function", "plans_nonsargable_join", "plans_leading_wildcard_like"],
]

_ROOT_OPEN = r"^\s*(<\?xml[^>]*\?>\s*)?<ShowPlanXML[\s>/]"
_ROOT_CLOSE = r"(</ShowPlanXML>|<ShowPlanXML[^<]*/>)\s*$"


def well_formed_plan(plan: Column) -> Column:
    """True when `plan` is a showplan document safe to hand to XPath."""
    parsed = F.from_xml(plan, "_corrupt_record string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.coalesce(plan.rlike(_ROOT_OPEN) & plan.rlike(_ROOT_CLOSE)
                      & parsed["_corrupt_record"].isNull(), F.lit(False))


def pack_expression(names: list[str], plan_col: str = "query_plan") -> Column:
    """One XPath call returning a '0'/'1' string, one character per flag (2+ flags)."""
    patterns = {"user_object": USER_OBJECT, **PLAN_PATTERNS}
    parts = ", ".join(f"number(boolean({patterns[n]}))" for n in names)
    xpath = f"concat({parts})"
    return F.expr(f"xpath_string({plan_col}, '{xpath}')")


def xpath_flags(plan: Column) -> list[Column]:
    """Spark-XPath evaluation: user_object then the eighteen flags, NULL for bad XML."""
    ok = well_formed_plan(plan)
    packs = [F.when(ok, pack_expression(names)) for names in PACKS]
    out = []
    for i, names in enumerate(PACKS):
        for j, name in enumerate(names):
            out.append((F.substring(packs[i], j + 1, 1) == "1").alias(name))
    return out


SHOWPLAN_NS = "{http://schemas.microsoft.com/sqlserver/2004/07/showplan}"
FLAG_ORDER = ["user_object"] + list(PLAN_PATTERNS)


def _q(tag: str) -> str:
    return SHOWPLAN_NS + tag


def _path(el, *tags):
    """Elements reached from `el` through the child steps `tags`."""
    level = [el]
    for t in tags:
        level = [c for e in level for c in e if c.tag == _q(t)]
    return level


def _scalar_subtree(el):
    """`el` itself and its descendant ScalarOperator elements."""
    return el.iter(_q("ScalarOperator"))


def evaluate_plan(root) -> dict[str, bool]:
    """All patterns of one parsed showplan document."""
    f = dict.fromkeys(FLAG_ORDER, False)
    phys = {"Clustered Index Scan": "plans_clustered_index_scan", "Index Scan": "plans_index_scan",
            "Table Scan": "plans_table_scan", "RID Lookup": "plans_rid_lookup",
            "Table Spool": "plans_table_spool", "Index Spool": "plans_index_spool",
            "Sort": "plans_sort"}
    table_var_object = False
    table_var_use = False
    join = False
    expr_under_relop = False
    like_in_index_predicate = False
    leading_wildcard_const = False
    # Walk with an "inside a RelOp" marker, needed for //RelOp//ScalarOperator.
    stack = [(root, False)]
    while stack:
        el, in_relop = stack.pop()
        tag = el.tag
        a = el.attrib
        if tag == _q("RelOp"):
            op = a.get("PhysicalOp")
            if op in phys:
                f[phys[op]] = True
            if op is not None and "Remote" in op:
                f["plans_remote_query"] = True
            if "Join" in a.get("LogicalOp", ""):
                join = True
            for ix in _path(el, "IndexScan", "Predicate", "ScalarOperator"):
                for s in _scalar_subtree(ix):
                    if any(c.tag == _q("Intrinsic") and c.get("FunctionName") == "like" for c in s):
                        like_in_index_predicate = True
                for s0 in _path(ix, "Compare", "ScalarOperator"):
                    for s in _scalar_subtree(s0):
                        if any((c.tag == _q("Intrinsic") and "FunctionName" in c.attrib)
                               or c.tag == _q("IF") for c in s):
                            f["plans_nonsargable_function"] = True
        elif tag == _q("Object"):
            schema = a.get("Schema")
            if schema is not None and schema != "[sys]":
                f["user_object"] = True
            if "@" in a.get("Table", ""):
                table_var_object = True
        elif tag == _q("IndexScan"):
            if a.get("Lookup") == "1":
                f["plans_lookup"] = True
        elif tag == _q("MissingIndexes"):
            f["plans_missing_index"] = True
        elif tag == _q("PlanAffectingConvert"):
            f["plans_implicit_conversion"] = True
        elif tag == _q("UserDefinedFunction"):
            f["plans_user_function"] = True
        elif tag == _q("StmtSimple"):
            if a.get("StatementOptmEarlyAbortReason") == "MemoryLimitExceeded":
                f["plans_compile_memory_exceeded"] = True
        elif tag == _q("Warnings"):
            if len(el):
                f["plans_warning"] = True
        elif tag == _q("ColumnReference"):
            if a.get("Table", "").startswith("@"):
                table_var_use = True
        elif tag == _q("ScalarOperator"):
            if in_relop and "Expr" in a.get("ScalarString", ""):
                expr_under_relop = True
        elif tag == _q("Const"):
            v = a.get("ConstValue")
            if v is not None:
                pos = 2 if v.startswith("N") else 1
                if v[pos:pos + 1] == "%":
                    leading_wildcard_const = True
        child_in_relop = in_relop or tag == _q("RelOp")
        for c in el:
            if c.tag == _q("Object") and c.get("Table", "").startswith("[@") and _path(
                    el, "SeekPredicates", "SeekPredicateNew", "SeekKeys", "Prefix",
                    "RangeColumns", "ColumnReference"):
                table_var_use = True
            stack.append((c, child_in_relop))
    f["plans_table_variable"] = table_var_object and table_var_use
    f["plans_nonsargable_join"] = join and expr_under_relop
    f["plans_leading_wildcard_like"] = like_in_index_predicate and leading_wildcard_const
    return f


def _impact(group) -> float:
    try:
        impact = float(group.get("Impact", 0))
    except ValueError:
        return 0.0
    return impact if math.isfinite(impact) else 0.0


def missing_indexes(root) -> list[dict]:
    """The indexes that one parsed document asks for, with the impact of their group."""
    impacts = {index: _impact(group) for group in root.iter(_q("MissingIndexGroup")) for index in group.iter(_q("MissingIndex"))}
    found = []
    for index in root.iter(_q("MissingIndex")):
        columns = {usage: {c.get("Name", "") for g in index.iter(_q("ColumnGroup")) if g.get("Usage") == usage
                           for c in g.iter(_q("Column"))} for usage in ("EQUALITY", "INEQUALITY", "INCLUDE")}
        found.append({"database": index.get("Database", ""), "schema_name": index.get("Schema", ""),
                      "table_name": index.get("Table", ""), "impact": impacts.get(index, 0.0),
                      **{f"{name}_columns": ",".join(sorted(columns[usage])) for name, usage in (
                          ("equality", "EQUALITY"), ("inequality", "INEQUALITY"), ("included", "INCLUDE"))}})
    return found


SUGGESTIONS = ("array<struct<database: string, schema_name: string, table_name: string, equality_columns: string, "
               "inequality_columns: string, included_columns: string, impact: double>>")


def read_plan(text: str | None) -> tuple[str | None, str | None]:
    """(flags, missing indexes) from one parse: '0'/'1' per entry of FLAG_ORDER, and a JSON list if there is any.

    Both are None when the text is not a well-formed document.
    """
    if text is None:
        return None, None
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return None, None
    f = evaluate_plan(root)
    indexes = missing_indexes(root) if f["plans_missing_index"] else []
    return "".join("1" if f[k] else "0" for k in FLAG_ORDER), json.dumps(indexes) if indexes else None


def plan_flag_string(text: str | None) -> str | None:
    """The flags alone; see `read_plan`."""
    return read_plan(text)[0]


def _read_batches(plans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_plan(p) for p in plans], columns=["flags", "indexes"], dtype=object)


read_plan_udf = F.pandas_udf(_read_batches, StructType([StructField("flags", StringType()), StructField("indexes", StringType())]))
