"""What a cached plan's XML says about its query: the tables it reads, and the query without its literals.

Each reader gets a parsed document of a plan that touches a user object, and
runs in the tasks that scan the plan cache, so only its small result is shuffled.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from fleetcheck.functions.showplan import SHOWPLAN_NS

# Ship the readers to Python workers by value (standard library only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REL_OP, INDEX_SCAN, OBJECT = (SHOWPLAN_NS + tag for tag in ("RelOp", "IndexScan", "Object"))
SCANS = {"Table Scan", "Index Scan", "Clustered Index Scan"}

_NAME = r'\[[^\]]*(?:\]\][^\]]*)*\]|"[^"]*(?:""[^"]*)*"'
_WORD_BEFORE = r"(?<![\w@#$])"
_NAME_OR_LITERAL = re.compile(rf"({_NAME})|(?:{_WORD_BEFORE}N)?'[^']*(?:''[^']*)*'|{_WORD_BEFORE}\d[\w.]*")
_NAME_OR_LIST = re.compile(rf"({_NAME})|\?(?:[\s,]*\?)+")


def table_reads(root) -> list[dict]:
    """Each table that operators of the plan read, and whether any of them scans it or looks rows up in it."""
    reads: dict[tuple, list[bool]] = {}
    stack = [(root, None, False)]
    while stack:
        element, operator, lookup = stack.pop()
        if element.tag == REL_OP:
            operator = element.get("PhysicalOp", "")
        elif element.tag == INDEX_SCAN:
            lookup = lookup or element.get("Lookup") == "1"
        elif (element.tag == OBJECT and operator is not None and "Table" in element.attrib
              and element.get("Schema") != "[sys]"):
            table = element.get("Database", ""), element.get("Schema", ""), element.get("Table")
            how = reads.setdefault(table, [False, False])
            how[0] |= operator in SCANS
            how[1] |= lookup or operator == "RID Lookup"
        stack.extend((child, operator, lookup) for child in element)
    return [{"database": d, "schema_name": s, "table_name": t, "scans": scans, "looks_up": looks_up}
            for (d, s, t), (scans, looks_up) in reads.items()]


def without_literals(query: str) -> str:
    """`query` with each literal, or list of literals, as one `?` and each run of white space as one blank."""
    marked = _NAME_OR_LITERAL.sub(lambda found: found[1] or "?", query)
    return " ".join(_NAME_OR_LIST.sub(lambda found: found[1] or "?", marked).split())


def query_shape(root) -> str | None:
    """The plan's statements without their literals; None if it names no statement."""
    statements = [e.get("StatementText") for e in root.iter() if "StatementText" in e.attrib]
    return without_literals(" ".join(statements)) if statements else None


def _reader(read, returns: DataType):
    """A UDF applying `read` to each well-formed plan that touches a user object; NULL for the others."""
    def read_text(text):
        try:
            root = ET.fromstring(text)
        except (ET.ParseError, TypeError, ValueError):
            return None
        user_object = any(o.get("Schema", "[sys]") != "[sys]" for o in root.iter(OBJECT))
        return read(root) if user_object else None

    def read_batch(plans: pd.Series) -> pd.Series:
        return pd.Series([read_text(plan) for plan in plans], dtype=object)

    # Spark may copy a deterministic expression into a filter and parse every plan twice.
    return F.pandas_udf(read_batch, returns).asNondeterministic()


table_reads_udf = _reader(table_reads, ArrayType(
    StructType().add("database", StringType()).add("schema_name", StringType()).add("table_name", StringType())
    .add("scans", BooleanType()).add("looks_up", BooleanType())))
query_shape_udf = _reader(query_shape, StringType())
