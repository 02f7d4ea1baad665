"""The health report of each snapshot as a web page that a client can read and print.

A page holds everything it needs, is plain ASCII and has no line breaks, so
any server, mail program or text table can carry it.  Its lists hold one entry
per check, so a page's size is bounded by the number of checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K
from fleetcheck.operators import report

# What to do about each finding.
ACTIONS = {
    "affinity_overlap": "Give processors either to CPU affinity or to I/O affinity, or return both masks to 0.",
    "low_cost_threshold": "Raise the cost threshold for parallelism, for example to 50, and watch the CPU load.",
    "lightweight_pooling_on": "Turn lightweight pooling off and restart the service.",
    "remote_dac_off": "Allow remote admin connections, so that a hanging server can still be reached.",
    "adhoc_cache_bloat": "Turn on optimisation for ad hoc workloads.",
    "maxdop_mismatch": "Set the maximum degree of parallelism to the recommended value.",
    "max_memory_out_of_range": "Set max server memory to a value within the recommended band.",
    "numa_imbalance": "Spread processors, memory and connections evenly over the NUMA nodes.",
    "agent_not_running": "Start the job agent and let it start with the server.",
    "recent_crash_dumps": "Have the memory dumps analysed and install the fix for their cause.",
    "auto_create_stats_off": "Turn on automatic creation of statistics.",
    "auto_update_stats_off": "Turn on automatic updates of statistics.",
    "auto_close_on": "Turn off auto-close.",
    "auto_shrink_on": "Turn off auto-shrink.",
    "page_checksum_off": "Set page verification to checksum, then rebuild indexes so that pages get one.",
    "compat_level_mismatch": "Test the applications at the server's own compatibility level, then raise it.",
    "database_inaccessible": "Find out why the database is not accessible; repair, restore or remove it.",
    "query_store_off": "Turn on the query store.",
    "query_store_unhealthy": "Free or enlarge the query store and return it to its desired state.",
    "statistics_never_updated": "Update the statistics, and schedule a job that keeps them current.",
    "deprecated_type_columns": "Change the columns to varbinary(max), varchar(max) or nvarchar(max).",
    "unindexed_foreign_keys": "Create an index on the columns of each listed foreign key.",
    "large_heaps": "Give each listed table a clustered index.",
    "identity_near_overflow": "Change the column to a larger type before its values run out.",
    "sequence_near_overflow": "Raise the maximum of the sequence, or let it use a larger type.",
    "fragmented_indexes": "Rebuild the listed indexes and schedule index maintenance.",
    "tempdb_file_count": "Bring the number of temp database data files to the recommended one.",
    "tempdb_unequal_files": "Give all temp database data files the same size and growth.",
    "tempdb_on_system_drive": "Move the temp database off the system drive.",
    "tempdb_shared_drive": "Give the temp database a drive of its own.",
    "tempdb_uneven_growth": "Let all temp database files grow together.",
    "tempdb_mixed_extents": "Let the temp database allocate uniform extents only.",
    "plans_missing_index": "Review the indexes that the plans ask for, and create those that pay off.",
    "plans_implicit_conversion": "Compare columns with values of their own type.",
    "plans_compile_memory_exceeded": "Split the queries that are too large to be optimised.",
    "plans_table_variable": "Replace large table variables by temporary tables.",
    "plans_leading_wildcard_like": "Avoid patterns that start with a wildcard, or use full-text search.",
    "build_outdated": "Install the latest build of this version.",
    "mainstream_support_ended": "Plan the upgrade to a version with mainstream support.",
    "extended_support_ended": "Upgrade to a supported version; this one gets no more security fixes.",
}
PLAN_ACTION = "Review the listed cached plans and tune the queries or indexes behind them."
OTHER_ACTION = "Review the evidence of this finding and agree on a fix."

STYLE = ("body{font:15px/1.5 sans-serif;max-width:60em;margin:2em auto;padding:0 1em;color:#222}"
         "table{border-collapse:collapse;width:100%}th,td{border:1px solid #bbb;padding:.3em .6em;text-align:left;vertical-align:top}"
         "th{background:#eee}h1{margin-bottom:0}#score p{font-size:1.6em;margin:0}"
         "@media print{body{margin:0;max-width:none}tr,li{break-inside:avoid}thead{display:table-header-group}}")


def escaped(text: Column | str) -> Column:
    """Text for a page: markup and characters outside ASCII as character references, control characters as blanks."""
    def reference(character: Column) -> Column:
        code = F.ascii(character)
        return (F.when((code < 32) | (code == 127), " ")
                .when((code > 127) | character.isin(*"&<>\"'"), F.concat(F.lit("&#"), code, F.lit(";")))
                .otherwise(character))
    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.coalesce(F.array_join(F.transform(characters, reference), ""), F.lit(""))


def _text(*parts: Column | str) -> Column:
    """Markup (strings) and values (columns) in a row."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _each(items: Column, *parts) -> Column:
    """`parts` for each entry; functions among them get the entry."""
    return F.array_join(F.transform(items, lambda i: _text(*[p(i) if callable(p) and not isinstance(p, Column) else p
                                                             for p in parts])), "")


def _list(items: Column, tag: str, when_empty: str) -> Column:
    entries = _each(items, "<li>", lambda i: i["title"], "</li>")
    return F.when(F.size(items) == 0, f"<p>{when_empty}</p>").otherwise(_text(f"<{tag}>", entries, f"</{tag}>"))


def _section(name: str, heading: str, *parts) -> list:
    return [f'<section id="{name}"><h2>{heading}</h2>', *parts, "</section>"]


def _advice(failed: DataFrame) -> DataFrame:
    """Failed checks as the report lists them: upgrades take the most effort, instance-wide settings carry risk."""
    key = F.col("check_key")
    actions = F.create_map(*[F.lit(part) for entry in ACTIONS.items() for part in entry])
    return failed.select(
        *K, "priority", escaped("title").alias("title"), F.coalesce("impact", F.lit("")).alias("impact"),
        F.when(key.isin(*report.UPGRADES), "High").otherwise(F.coalesce("effort", F.lit(""))).alias("effort"),
        F.when(key.isin(*report.INSTANCE_WIDE) & ~F.coalesce(F.col("risk") == "High", F.lit(False)), "Medium")
        .otherwise(F.coalesce("risk", F.lit(""))).alias("risk"),
        F.coalesce(F.try_element_at(actions, key), F.when(key.startswith("plans_"), PLAN_ACTION),
                   F.lit(OTHER_ACTION)).alias("action"),
        F.when(key.isin(*report.UPGRADES), "project").when(key.isin(*report.MAINTENANCE_WINDOW), "window")
        .otherwise("now").alias("step"))


def client_report(findings: DataFrame, profile: DataFrame) -> DataFrame:
    """One page per snapshot of `profile`, with its score, band and numbers of failed and passed checks.

    A snapshot without findings gets a page that says so.
    """
    columns = ["priority", "title", "impact", "effort", "risk", "action", "step"]
    failed = (_advice(report.failed_checks(findings)).groupBy(*K)
              .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("found")))
    passed = (report.passed_checks(findings).groupBy(*K)
              .agg(F.array_sort(F.collect_list(F.struct(escaped("title").alias("title"), "check_key"))).alias("fine")))
    nothing = F.array()
    rows = (profile.select(*K, "server_name", "product_version", "edition")
            .join(report.instance_score(findings), K, "left").join(failed, K, "left").join(passed, K, "left")
            .withColumn("found", F.coalesce("found", nothing.cast(failed.schema["found"].dataType)))
            .withColumn("fine", F.coalesce("fine", nothing.cast(passed.schema["fine"].dataType))))
    band = report.score_band(rows).select(*K, "band")
    rows = rows.join(band, K).withColumn("server", escaped("server_name"))

    found, fine = F.col("found"), F.col("fine")
    high = F.size(F.filter(found, lambda f: f["impact"] == "High"))
    score = F.coalesce(_text(F.col("score"), " of 100"), F.lit("No score"))

    def steps(step: str) -> Column:
        return F.filter(found, lambda f: f["step"] == step)

    def cell(name: str) -> list:
        return ["<td>", lambda f: f[name].cast("string"), "</td>"]
    head = "".join(f"<th>{h}</th>" for h in ("#", "Finding", "Impact", "Effort", "Risk", "Action"))
    table = _each(found, "<tr>", *[part for name in columns[:6] for part in cell(name)], "</tr>")
    page = _text(
        '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Health report of ', F.col("server"),
        f"</title><style>{STYLE}</style></head><body><header><h1>Health report of ", F.col("server"), "</h1><p>Version ",
        escaped("product_version"), ", ", escaped("edition"), ", snapshot of ", F.date_format("snapshot_ts", "yyyy-MM-dd"),
        "</p></header>",
        *_section("summary", "Executive summary", "<p>", F.size(found), " of ", F.size(found) + F.size(fine),
                  " checks found something to improve, ", high, " of them with high impact. State of the server: ",
                  F.col("band"), ".</p>"),
        *_section("score", "Score", "<p>", score, ": ", F.col("band"), "</p>"),
        *_section("key-findings", "Key findings", _list(F.slice(found, 1, 10), "ol", "None.")),
        *_section("all-findings", "All findings", f"<table><thead><tr>{head}</tr></thead><tbody>", table, "</tbody></table>"),
        *_section("passed-checks", "Passed checks", _list(fine, "ul", "None.")),
        *_section("next-steps", "Next steps",
                  "<h3>During normal operation</h3>", _list(steps("now"), "ul", "Nothing to do."),
                  "<h3>In a maintenance window</h3>", _list(steps("window"), "ul", "Nothing to do."),
                  "<h3>As a project of its own</h3>", _list(steps("project"), "ul", "Nothing to do.")),
        *_section("about", "About", "<p>The score is 100 less the share of all possible impact that the findings have. "
                  "From 85 a server is healthy, from 70 acceptable, from 50 it needs attention, below that it is critical. "
                  "Checks whose data could not be collected are left out.</p>"),
        "</body></html>")
    return rows.select(*K, "score", "band", F.size(found).cast("bigint").alias("failed"),
                       F.size(fine).cast("bigint").alias("passed"), page.alias("html"))
