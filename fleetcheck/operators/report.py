"""Scores and report tables built from the findings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, grade_label


def instance_score(findings: DataFrame) -> DataFrame:
    """0-100 per snapshot: 100 * (1 - current impact / worst impact), half up."""
    s = findings.groupBy(*K).agg(F.sum("current_state_impact").alias("cur"),
                                 F.sum("worst_case_impact").alias("worst"))
    ratio = F.try_divide(F.col("cur").cast("decimal(20,0)"), F.col("worst").cast("decimal(20,0)"))
    return s.select(*K, F.round((F.lit(1) - ratio) * 100, 0).cast("int").alias("score"))


def score_band(scores: DataFrame) -> DataFrame:
    """Health band of each score."""
    s = F.col("score")
    band = (F.when(s.isNull(), "Score unavailable").when(s >= 85, "Healthy")
            .when(s >= 70, "Acceptable").when(s >= 50, "Needs Attention").otherwise("Critical"))
    return scores.select(*K, "score", band.alias("band"))


def failed_checks(findings: DataFrame) -> DataFrame:
    """Failed findings ranked by impact (desc), then effort and risk (asc).

    `score_impact` is the points a finding costs: its current impact over the
    snapshot's total worst-case impact, passes included.
    """
    by_k = Window.partitionBy(*K)
    order = Window.partitionBy(*K).orderBy(F.desc("current_state_impact"),
                                           "recommendation_effort", "recommendation_risk",
                                           "check_key")
    share = F.try_divide(F.col("current_state_impact").cast("decimal(20,0)") * 100,
                         F.sum("worst_case_impact").over(by_k).cast("decimal(20,0)"))
    return (findings.withColumn("score_impact", F.round(share, 0).cast("int"))
            .filter(F.col("requires_attention"))
            .withColumn("priority", F.row_number().over(order))
            .select(*K, "priority", "check_key", "title",
                    grade_label("current_state_impact").alias("impact"),
                    grade_label("recommendation_effort").alias("effort"),
                    grade_label("recommendation_risk").alias("risk"),
                    "score_impact", "evidence", "responsible_team"))


def passed_checks(findings: DataFrame) -> DataFrame:
    """Passed findings of each snapshot."""
    return (findings.filter(~F.col("requires_attention"))
            .select(*K, "check_key", "title", "evidence", "responsible_team"))


def key_findings(failed: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-priority failed findings of each snapshot."""
    return failed.filter(F.col("priority") <= k)


# Remediation tags per check: upgrades take the most effort; instance-wide
# settings carry risk; disruptive fixes need a maintenance window.
UPGRADES = {"mainstream_support_ended", "extended_support_ended"}
INSTANCE_WIDE = {"affinity_overlap", "low_cost_threshold", "lightweight_pooling_on",
                 "remote_dac_off", "adhoc_cache_bloat", "maxdop_mismatch",
                 "max_memory_out_of_range"}
MAINTENANCE_WINDOW = INSTANCE_WIDE | UPGRADES | {
    "build_outdated", "compat_level_mismatch", "statistics_never_updated",
    "deprecated_type_columns", "large_heaps", "identity_near_overflow", "fragmented_indexes"}
# Settings whose unusual (neither default nor recommended) value deserves a
# look before changing it, with their defaults.
SETTING_DEFAULTS = {
    "low_cost_threshold": ("cost_threshold_for_parallelism_in_use", 5),
    "maxdop_mismatch": ("max_degree_of_parallelism_in_use", 0),
    "max_memory_out_of_range": ("max_server_memory_mb_value", 2147483647),
}


def remediation_advice(findings: DataFrame, settings: DataFrame) -> DataFrame:
    """Plan-ready tags per finding; the score is not changed.

    `settings` is the per-snapshot settings pivot.  Effort rises to 3 for
    upgrades, risk to at least 2 for instance-wide settings.
    """
    key = F.col("check_key")
    effort = F.when(key.isin(*UPGRADES), F.lit(3)).otherwise(F.col("recommendation_effort"))
    risk = F.when(key.isin(*INSTANCE_WIDE),
                  F.greatest(F.col("recommendation_risk"), F.lit(2))).otherwise(
        F.col("recommendation_risk"))
    unusual = F.lit(False)
    for check, (col, default) in SETTING_DEFAULTS.items():
        unusual = unusual | ((key == check) & F.col("requires_attention")
                             & F.coalesce(F.col(col) != default, F.lit(False)))
    cols = sorted({c for c, _ in SETTING_DEFAULTS.values()})
    return (findings.join(settings.select(*K, *cols), K, "left")
            .select(*K, "check_key", "requires_attention", effort.cast("int").alias("effort"),
                    risk.cast("int").alias("risk"),
                    (F.col("requires_attention") & key.isin(*MAINTENANCE_WINDOW))
                    .alias("needs_window"),
                    unusual.alias("investigate_first")))


def report_document(findings: DataFrame, profile: DataFrame) -> DataFrame:
    """One nested record per snapshot: server facts, score, ordered failed and passed checks.

    The arrays hold one entry per check of the snapshot, so their size is
    bounded by the number of checks.
    """
    score = instance_score(findings)
    failed = (failed_checks(findings).groupBy(*K)
              .agg(F.array_sort(F.collect_list(F.struct("priority", "check_key", "title",
                                                        "impact"))).alias("_f")))
    passed = (findings.filter(~F.col("requires_attention")).groupBy(*K)
              .agg(F.array_sort(F.collect_list(F.struct(
                  (-F.col("worst_case_impact")).alias("w"), "check_key"))).alias("_p")))
    empty_f = F.array().cast("array<struct<check_key:string,title:string,impact:string>>")
    return (profile.select(*K, "server_name", "product_version", "edition")
            .join(score, K, "left").join(failed, K, "left").join(passed, K, "left")
            .select(*K, "server_name", "product_version", "edition", "score",
                    F.coalesce(F.transform("_f", lambda e: F.struct(
                        e["check_key"].alias("check_key"), e["title"].alias("title"),
                        e["impact"].alias("impact"))), empty_f).alias("failed"),
                    F.coalesce(F.transform("_p", lambda e: e["check_key"]),
                               F.array().cast("array<string>")).alias("passed")))


def score_history(scores: DataFrame) -> DataFrame:
    """Each instance's score over its snapshots with the change since the previous one."""
    w = Window.partitionBy("instance_id").orderBy("snapshot_ts")
    prev = F.lag("score").over(w)
    return scores.select(*K, "score", prev.alias("previous_score"),
                         (F.col("score") - prev).alias("change"),
                         F.row_number().over(w).cast("int").alias("snapshot_rank"))


def fleet_check_failure_rates(findings: DataFrame) -> DataFrame:
    """Share of instances failing each check at their latest audited snapshot."""
    latest = findings.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    at_latest = findings.join(latest, K, "left_semi")
    return (at_latest.groupBy("check_key")
            .agg(F.count("*").alias("instances"),
                 F.count_if("requires_attention").alias("failing"))
            .withColumn("failure_rate", F.col("failing") / F.col("instances")))


def finding_episodes(findings: DataFrame) -> DataFrame:
    """Runs of consecutive failed findings of each instance and check, and when a pass ended them.

    A snapshot without a finding for the check neither ends nor lengthens a
    run.  A window holds the snapshots of one instance and check.
    """
    history = Window.partitionBy("instance_id", "check_key").orderBy("snapshot_ts")
    passed = F.when(~F.col("requires_attention"), F.col("snapshot_ts"))
    return (findings.select("instance_id", "check_key", "snapshot_ts", "requires_attention", "current_state_impact",
                            F.count(passed).over(history).alias("episode"),
                            F.min(passed).over(history.rowsBetween(1, Window.unboundedFollowing)).alias("resolved_at"))
            .filter("requires_attention").groupBy("instance_id", "check_key", "episode")
            .agg(F.min("snapshot_ts").alias("first_failed"), F.max("snapshot_ts").alias("last_failed"),
                 F.count("*").alias("failed_snapshots"), F.max("current_state_impact").alias("peak_impact"),
                 F.first("resolved_at").alias("resolved_at"))
            .drop("episode"))
