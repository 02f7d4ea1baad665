"""Plan-cache mining: one parse of each plan's XML feeds eighteen checks.

Flags and missing indexes are read in the tasks that scan the plan cache, so
plan text is never shuffled unless the caller asks for it (`tasks`).
Copies of a plan row are folded on `(K, plan_handle)` using the small flag
columns, and counts per snapshot are a partial aggregate, so a hot instance
owning much of the cache never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K
from fleetcheck.functions.plan_contents import query_shape_udf, table_reads_udf
from fleetcheck.functions.showplan import (ELIGIBLE_CACHE_TYPES, ELIGIBLE_OBJECT_TYPES,
                                           FLAG_ORDER, PLAN_PATTERNS, SUGGESTIONS, read_plan_udf, xpath_flags)

PLAN_CHECKS = list(PLAN_PATTERNS)


def eligible_plans(cached_plans: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Plans the audit reads: compiled plans of ad hoc, prepared and procedure batches; with `more` columns."""
    return (cached_plans
            .filter(F.col("query_plan").isNotNull()
                    & F.col("cacheobjtype").isin(ELIGIBLE_CACHE_TYPES)
                    & F.col("objtype").isin(ELIGIBLE_OBJECT_TYPES))
            .select(*K, "plan_handle", "usecounts", "query_plan", "objtype", "database_id", "size_in_bytes",
                    *more))


def parsed_plans(cached_plans: DataFrame, tasks: int | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Per eligible plan row: `user_object`, the eighteen flags and the missing indexes (JSON), from one parse.

    `tasks` deals the plan texts over so many tasks first, which helps with an
    export whose plans all lie in one row group of one file.  `more` columns are kept.
    """
    plans = eligible_plans(cached_plans, more)
    packed = (plans.repartition(tasks) if tasks else plans).select(
        *K, "plan_handle", "usecounts", *more, read_plan_udf(F.col("query_plan")).alias("_p"))
    return packed.select(*K, "plan_handle", "usecounts", *more, F.col("_p.indexes").alias("indexes"), *[
        (F.substring("_p.flags", i + 1, 1) == "1").alias(name) for i, name in enumerate(FLAG_ORDER)])


def plan_flags_per_row(cached_plans: DataFrame, engine: str = "python", tasks: int | None = None) -> DataFrame:
    """Per eligible plan row: `user_object` and the eighteen flags.

    `engine="xpath"` evaluates the same patterns with Spark's XPath functions.
    Nothing filters on the flags here: a filter would be pushed below the
    projection and evaluate the parser a second time.
    """
    if engine == "xpath":
        return eligible_plans(cached_plans).select(*K, "plan_handle", *xpath_flags(F.col("query_plan")))
    return parsed_plans(cached_plans, tasks).drop("usecounts", "indexes")


def missing_index_suggestions(cached_plans: DataFrame, tasks: int | None = None) -> DataFrame:
    """The indexes that cached plans ask for, per snapshot, weighed by how often those plans ran.

    A plan counts once for a suggestion, with its highest impact; copies of a
    plan row count once.
    """
    suggestion = ["database", "schema_name", "table_name", "equality_columns", "inequality_columns", "included_columns"]
    asking = parsed_plans(cached_plans, tasks).select(
        *K, "plan_handle", "usecounts", "user_object", F.from_json("indexes", SUGGESTIONS).alias("indexes"))
    per_plan = (asking.select(*K, "plan_handle", "usecounts", "user_object", F.inline("indexes")).filter("user_object")
                .groupBy(*K, "plan_handle", *suggestion)
                .agg(F.max("usecounts").alias("usecounts"), F.max("impact").alias("impact")))
    return per_plan.groupBy(*K, *suggestion).agg(
        F.count("*").alias("plans"), F.sum("usecounts").alias("executions"), F.max("impact").alias("max_impact"),
        F.sum(F.col("usecounts") * F.col("impact") / 100).alias("benefit"))


def plan_table_access(cached_plans: DataFrame) -> DataFrame:
    """The tables that cached plans read, per snapshot, weighed by how often plans that scan them or look rows up ran.

    A plan counts once for a table, however often it reads it; copies of a
    plan row count once.
    """
    table = ["database", "schema_name", "table_name"]
    per_plan = (eligible_plans(cached_plans)
                .select(*K, "plan_handle", "usecounts", table_reads_udf("query_plan").alias("reads"))
                .select(*K, "plan_handle", "usecounts", F.inline("reads"))
                .groupBy(*K, "plan_handle", *table)
                .agg(*[F.max(c).alias(c) for c in ("usecounts", "scans", "looks_up")]))

    def executions_if(flag: str):
        return F.sum(F.when(F.col(flag), F.col("usecounts")).otherwise(0))
    return per_plan.groupBy(*K, *table).agg(
        F.count("*").alias("plans"), F.sum("usecounts").alias("executions"),
        executions_if("scans").alias("scan_executions"), executions_if("looks_up").alias("lookup_executions"))


def adhoc_query_families(cached_plans: DataFrame) -> DataFrame:
    """Cached ad hoc plans by the query they share once literals are left out, per snapshot and database.

    Many single-use plans in one family show a query that should take
    parameters.  Plans without a statement text are left out; copies of a plan
    row count once.
    """
    per_plan = (eligible_plans(cached_plans).filter(F.col("objtype") == "Adhoc")
                .select(*K, "plan_handle", "database_id", "usecounts", "size_in_bytes",
                        query_shape_udf("query_plan").alias("query"))
                .groupBy(*K, "plan_handle")
                .agg(*[F.max(c).alias(c) for c in ("database_id", "usecounts", "size_in_bytes", "query")]))
    return per_plan.filter(F.col("query").isNotNull()).groupBy(*K, "database_id", "query").agg(
        F.count("*").alias("plans"), F.count_if(F.col("usecounts") == 1).alias("single_use_plans"),
        F.sum("usecounts").alias("executions"), F.sum("size_in_bytes").alias("bytes"))


def plan_features(cached_plans: DataFrame, engine: str = "python", tasks: int | None = None) -> DataFrame:
    """One row per snapshot and plan with the eighteen flags, plans with none dropped."""
    return flagged_plans(plan_flags_per_row(cached_plans, engine, tasks))


def flagged_plans(parsed: DataFrame) -> DataFrame:
    """The plans with at least one flag, from the flags of each plan row."""
    per_plan = (parsed.groupBy(*K, "plan_handle")
                .agg(*[F.max(c).alias(c) for c in ["user_object"] + PLAN_CHECKS]))
    return (per_plan.filter(F.col("user_object") & F.greatest(*[F.col(c) for c in PLAN_CHECKS]))
            .drop("user_object"))


def plan_counts(cached_plans: DataFrame, engine: str = "python", tasks: int | None = None) -> DataFrame:
    """Per snapshot with at least one flagged plan: plans per check."""
    return count_flags(plan_features(cached_plans, engine, tasks))


def count_flags(flagged: DataFrame) -> DataFrame:
    """Plans per check in each snapshot, from `flagged_plans`."""
    return (flagged.groupBy(*K)
            .agg(*[F.count_if(F.col(c)).alias(c) for c in PLAN_CHECKS]))


def plans_check(counts: DataFrame, check: str) -> DataFrame:
    """Snapshots where `check` found plans, from the shared counts."""
    return (counts.filter(F.col(check) > 0)
            .select(*K, F.col(check).cast("bigint").alias("plan_count")))


def plan_reuse_growth(cached_plans: DataFrame) -> DataFrame:
    """Growth of each plan's use count since the instance's previous snapshot."""
    plans = (cached_plans.select(*K, "plan_handle", "usecounts")
             .dropDuplicates(K + ["plan_handle"]))
    snaps = plans.select(*K).distinct()
    prev = snaps.withColumn("prev_ts", F.lag("snapshot_ts").over(
        Window.partitionBy("instance_id").orderBy("snapshot_ts")))
    cur = plans.join(prev.filter(F.col("prev_ts").isNotNull()), K)
    before = plans.select("instance_id", F.col("snapshot_ts").alias("prev_ts"), "plan_handle",
                          F.col("usecounts").alias("prev_usecounts"))
    return (cur.join(before, ["instance_id", "prev_ts", "plan_handle"])
            .select(*K, "plan_handle", "usecounts",
                    (F.col("usecounts") - F.col("prev_usecounts")).alias("growth")))


def approx_distinct_plans(cached_plans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per snapshot date: estimated distinct plan handles and exact plan bytes.

    The estimate is a HyperLogLog++ sketch merged across tasks; with a 1 %
    standard error, 5 % is five standard errors.
    """
    plans = (cached_plans.select(*K, "plan_handle", "size_in_bytes")
             .dropDuplicates(K + ["plan_handle"]))
    return (plans.groupBy(F.to_date("snapshot_ts").alias("snapshot_date"))
            .agg(F.approx_count_distinct("plan_handle", rsd).alias("distinct_plans"),
                 F.sum("size_in_bytes").alias("plans_bytes")))
