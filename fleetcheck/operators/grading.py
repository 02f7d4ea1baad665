"""Grading: violations -> one graded finding per snapshot and check.

A check is a `Rule`: a function returning its violation rows, and grade
expressions over `n` (violation rows for the snapshot) and `m` (a
check-specific measure such as plans found).  Grades are 0 None, 1 Low,
2 Medium, 3 High.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, explode_entries

TEAMS = {"P": "Production", "D": "Development", "PD": "Production/Development"}


@dataclass(frozen=True)
class Grade:
    attention: Column
    worst: Column
    current: Column
    effort: Column
    risk: Column


def flat(worst: int, impact: int, effort: int, risk: int) -> Callable[[Column, Column], Grade]:
    """Constant grades on a failure, zeros on a pass."""
    def g(n: Column, m: Column) -> Grade:
        fail = n > 0
        return Grade(fail, F.lit(worst), F.when(fail, impact).otherwise(0),
                     F.when(fail, effort).otherwise(0), F.when(fail, risk).otherwise(0))
    return g


def banded_effort(worst: int, impact: int, small: int, effort_small: int, effort_large: int,
                  risk: int) -> Callable[[Column, Column], Grade]:
    """Effort grows when more than `small` objects need fixing."""
    def g(n: Column, m: Column) -> Grade:
        fail = n > 0
        effort = F.when(n <= small, effort_small).otherwise(effort_large)
        return Grade(fail, F.lit(worst), F.when(fail, impact).otherwise(0),
                     F.when(fail, effort).otherwise(0), F.when(fail, risk).otherwise(0))
    return g


def plan_bands(n: Column, m: Column) -> Grade:
    """Plan checks: impact and effort by plans found (1-10, 11-30, more)."""
    fail = n > 0
    band = F.when(m <= 10, 1).when(m <= 30, 2).otherwise(3)
    return Grade(fail, F.lit(3), F.when(fail, band).otherwise(0), F.when(fail, band).otherwise(0),
                 F.when(fail, 2).otherwise(0))


@dataclass(frozen=True)
class Rule:
    key: str
    check_id: int
    title: str
    team: str
    sources: tuple[str, ...]
    violations: Callable
    grade: Callable[[Column, Column], Grade]
    # Per-violation-row measure and how it is folded per snapshot ("sum" or "max").
    measure: Callable[[], Column] | None = None
    measure_fold: str = "sum"
    stats: Callable | None = None
    # Columns that name the database; its violations are nested under them in the evidence.
    nest_by: tuple[str, ...] = ()
    # Grades of the corrected audit, where they differ.
    corrected_grade: Callable[[Column, Column], Grade] | None = None


def violation_rows(rule: Rule, violations: DataFrame) -> DataFrame:
    """(K, check_key, parent, row, mv): each violation as one JSON object plus its measure.

    `parent` is the JSON object of the database that the violation belongs to,
    for checks that nest by database.
    """
    cols = [c for c in violations.columns if c not in K and c not in rule.nest_by]
    mv = rule.measure() if rule.measure else F.lit(None)
    parent = F.to_json(F.struct(*rule.nest_by)) if rule.nest_by else F.lit(None).cast("string")
    return violations.select(*K, F.lit(rule.key).alias("check_key"), parent.alias("parent"),
                             F.to_json(F.struct(*cols)).alias("row"),
                             mv.cast("bigint").alias("mv"))


def fold_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(K, check_key, n, m, evidence) from violation rows, folded in two levels.

    `n` counts a check's violations, `m` is its measure, and `evidence` is the
    JSON array of all its rows in order.  Checks that nest by database have one
    element for each database, `{"database": ..., "objects": [...]}`.  The first
    aggregate folds the objects of one database, the second a server's databases.
    """
    max_keys = [r.key for r in rules if r.measure_fold == "max"]
    inner = rows.groupBy(*K, "check_key", "parent").agg(
        F.count("*").alias("n"), F.sum("mv").alias("_s"), F.max("mv").alias("_x"), _joined("row").alias("rows"))
    nested = F.concat(F.expr("left(parent, length(parent) - 1)"), F.lit(',"objects":['), "rows", F.lit("]}"))
    agg = (inner.withColumn("rows", F.when(F.col("parent").isNull(), F.col("rows")).otherwise(nested))
           .groupBy(*K, "check_key").agg(F.sum("n").alias("n"), F.sum("_s").alias("_s"), F.max("_x").alias("_x"),
                                         F.concat(F.lit("["), _joined("rows"), F.lit("]")).alias("evidence")))
    m = F.when(F.col("check_key").isin(max_keys), F.col("_x")).otherwise(F.col("_s")) \
        if max_keys else F.col("_s")
    return agg.select(*K, "check_key", "n", m.cast("bigint").alias("m"), "evidence")


def _joined(column: str) -> Column:
    return F.array_join(F.array_sort(F.collect_list(column)), ",")


def nest_evidence(rows: DataFrame) -> DataFrame:
    """One ordered evidence document of all violation rows per (K, check_key); see `fold_rows`."""
    return fold_rows(rows, ()).select(*K, "check_key", "evidence")


def evidence_truncation(findings: DataFrame) -> DataFrame:
    """Per finding with violations: how many of them its evidence document holds, counted from the document."""
    entries = F.from_json("evidence", "array<struct<objects: array<string>>>")
    # An entry without objects is a violation itself.
    held = F.aggregate(entries, F.lit(0), lambda total, e: total + F.coalesce(F.size(e["objects"]), F.lit(1)))
    return (findings.filter(F.col("violation_count") > 0)
            .select(*K, "check_key", F.col("violation_count").alias("violation_rows"),
                    F.coalesce(held, F.lit(0)).cast("bigint").alias("evidence_rows"))
            .withColumn("rows_left_out", F.col("violation_rows") - F.col("evidence_rows")))


def evidence_xml(rule_key: str, violations: DataFrame,
                 root: str | None = None, row_tag: str = "row") -> DataFrame:
    """The same evidence as XML: `<Root><row>...</row>...</Root>` per snapshot."""
    root = root or "".join(p.capitalize() for p in rule_key.split("_"))
    cols = [c for c in violations.columns if c not in K]
    nested = (violations.groupBy(*K)
              .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(row_tag)))
    return nested.select(*K, F.lit(rule_key).alias("check_key"),
                         F.to_xml(F.struct(row_tag), {"rowTag": root}).alias("evidence_xml"))


def grade_findings(snapshots: DataFrame, rules: Sequence[Rule], folded: DataFrame,
                   own_stats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Findings for every snapshot and rule: passes included, grades applied.

    `folded` comes from `fold_rows`; `own_stats` has frames (K, n, m) that
    replace its counts for the rules that count in their own way.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    base = snapshots.select(*K, F.explode(keys).alias("check_key"))
    df = base.join(folded, K + ["check_key"], "left")
    if own_stats:
        own = functools.reduce(DataFrame.union, [
            frame.select(*K, F.lit(key).alias("check_key"), F.col("n").alias("own_n"), F.col("m").alias("own_m"))
            for key, frame in own_stats.items()])
        counts_itself = F.col("check_key").isin(list(own_stats))
        df = df.join(own, K + ["check_key"], "left").withColumns({
            "n": F.when(counts_itself, F.col("own_n")).otherwise(F.col("n")),
            "m": F.when(counts_itself, F.col("own_m")).otherwise(F.col("m"))})
    n = F.col("n")
    m = F.col("m")
    skipped = m == -1
    n0 = F.coalesce(n, F.lit(0))
    parts = {"attention": None, "worst": None, "current": None, "effort": None, "risk": None,
             "title": None, "team": None}
    for r in rules:
        g = r.grade(n0, m)
        is_r = F.col("check_key") == r.key
        vals = {"attention": g.attention, "worst": g.worst, "current": g.current,
                "effort": g.effort, "risk": g.risk, "title": F.lit(r.title),
                "team": F.lit(TEAMS[r.team])}
        for name, v in vals.items():
            parts[name] = (F.when(is_r, v) if parts[name] is None
                           else parts[name].when(is_r, v))
    return df.select(
        *K, "check_key", parts["title"].alias("title"),
        F.coalesce(parts["attention"], F.lit(False)).alias("requires_attention"),
        parts["worst"].cast("int").alias("worst_case_impact"),
        parts["current"].cast("int").alias("current_state_impact"),
        parts["effort"].cast("int").alias("recommendation_effort"),
        parts["risk"].cast("int").alias("recommendation_risk"),
        F.when(skipped, F.lit(None)).otherwise(n0).cast("bigint").alias("violation_count"),
        F.when(skipped, F.lit('{"skipped":"fragmentation scan turned off"}'))
         .otherwise(F.col("evidence")).alias("evidence"),
        parts["team"].alias("responsible_team"))


def unresolved_errors(instances: DataFrame) -> DataFrame:
    """Distinct unresolved collection errors per snapshot."""
    errs = explode_entries(instances.select(*K, "collection_errors"), "collection_errors")
    return (errs.filter(~F.coalesce(F.col("resolved"), F.lit(False)))
            .drop("resolved").distinct())


def check_errors(instances: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Checks that could not run for a snapshot because a source read failed.

    The rule-to-source map is a fixed list (one row per rule and source), so
    it is broadcast.
    """
    spark = instances.sparkSession
    deps = spark.createDataFrame([(r.key, s) for r in rules for s in r.sources],
                                 "check_key string, source_table string")
    return (unresolved_errors(instances).join(F.broadcast(deps), "source_table")
            .select(*K, "check_key", "source_table", "error_number", "error_message",
                    "error_severity", "error_state", "is_deadlock_retry"))
