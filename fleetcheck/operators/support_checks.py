"""Version and support checks against the saved release lookups.

Both lookups come from two fixed web pages, so their size does not grow
with the fleet and they are broadcast to the instance scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K
from fleetcheck.functions.reuse import per_input
from fleetcheck.operators.versions import version_facts
from fleetcheck.sources.release_pages import latest_builds, lifecycle_calendar


def _version_parts(c: Column) -> Column:
    return F.transform(F.split(c, r"\."), lambda p: p.try_cast("int"))


def build_outdated(instances: DataFrame, release_pages: DataFrame,
                   corrected: bool = False) -> DataFrame:
    """Snapshots running an older build than the latest one published for their major.

    Builds compare as text (so 16.0.999.1 is not older than 16.0.1000.6);
    `corrected` compares the numeric parts instead.
    """
    latest = F.broadcast(latest_builds(release_pages).select("major", F.col("version").alias("latest")))
    cur = instances.select(*K, F.col("product_version").alias("current"),
                           F.substring_index("product_version", ".", 1).alias("major"))
    older = (_version_parts(F.col("current")) < _version_parts(F.col("latest"))) if corrected \
        else (F.col("current") < F.col("latest"))
    return cur.join(latest, "major").filter(older).select(*K, "current", "latest")


@per_input
def support_rows(instances: DataFrame, release_pages: DataFrame) -> DataFrame:
    """Every snapshot with its product's lifecycle years (NULL when unknown) and grade.

    The grade `g` is the audit's graded weight of the support state:
    0 long expired, 1 comfortably supported, 2 extended support ending this
    year, else 3 (including an unknown product).
    """
    cal = F.broadcast(lifecycle_calendar(release_pages)
                      .withColumn("_match", F.lower(F.trim("version"))))
    v = version_facts(instances).select(*K, F.lower(F.trim("product_name")).alias("_match"))
    df = v.join(cal, "_match", "left").drop("_match")
    y = F.year("snapshot_ts")
    ms, ext = F.col("mainstream_end_year"), F.col("extended_end_year")
    g = (F.when(ms < y - 1, 0).when((ms >= y) & (ext < y - 2), 1).when(ext == y, 2).otherwise(3))
    return df.withColumn("support_grade", g.cast("int"))


_COLS = ["version", "release_year", "mainstream_end_year", "extended_end_year"]


def mainstream_support_ended(instances: DataFrame, release_pages: DataFrame) -> DataFrame:
    """Snapshots whose product left mainstream support before the snapshot year."""
    df = support_rows(instances, release_pages)
    return df.filter(F.col("mainstream_end_year") < F.year("snapshot_ts")).select(*K, *_COLS)


def extended_support_ended(instances: DataFrame, release_pages: DataFrame) -> DataFrame:
    """Snapshots whose product left extended support before the snapshot year."""
    df = support_rows(instances, release_pages)
    return df.filter(F.col("extended_end_year") < F.year("snapshot_ts")).select(*K, *_COLS)
