"""Snapshot ingest: typed read, copy removal, quarantine and clean write.

Rows that repeat an earlier row are dropped first; the rest are quarantined
when their snapshot key is not a snapshot of `instances` (a row that cannot
belong to any collection run).  Late `collected_at` values are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcheck.sources import schemas
from fleetcheck.sources.tables import read_table

K = schemas.K


def _counted(df: DataFrame, name: str) -> DataFrame:
    """One row per distinct exported row with its number of copies.

    Copies are grouped on the row key where the exporter guarantees one, so
    only the key is hashed; NULLs compare equal, as in a whole-row match.
    """
    keys = schemas.ROW_KEYS.get(name) or df.columns
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count("*").alias("_copies"),
                                 *[F.first(c, ignorenulls=False).alias(c) for c in others]) \
        .select(*df.columns, "_copies")


def _validated(spark: SparkSession, path: str, name: str, snapshots: DataFrame, fmt: str):
    counted = _counted(read_table(spark, path, name, fmt), name)
    if name == "instances":
        return counted.withColumn("_known", F.lit(True))
    known = snapshots.withColumn("_known", F.lit(True))
    return counted.join(known, K, "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def snapshot_ingest_validation(spark: SparkSession, path: str, out_dir: str | None = None,
                               fmt: str = "parquet") -> DataFrame:
    """Per table: rows read, copies dropped, rows quarantined and rows kept.

    With `out_dir`, clean rows are written to `<out_dir>/clean/<table>`
    partitioned by snapshot date, and quarantined rows (with table name and
    reason) to `<out_dir>/quarantine/<table>`.  A missing table fails the run.
    """
    snapshots = read_table(spark, path, "instances", fmt).select(*K).distinct()
    summaries = []
    for name in schemas.TELEMETRY_TABLES:
        v = _validated(spark, path, name, snapshots, fmt)
        if out_dir:
            data = [c for c in v.columns if not c.startswith("_")]
            (v.filter("_known").select(*data).withColumn("snapshot_date", F.to_date("snapshot_ts"))
             .write.mode("overwrite").partitionBy("snapshot_date")
             .parquet(os.path.join(out_dir, "clean", name)))
            (v.filter(~F.col("_known")).select(*data)
             .withColumn("table_name", F.lit(name))
             .withColumn("reason", F.lit("snapshot key not among collected snapshots"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", name)))
        summaries.append(v.agg(
            F.sum("_copies").alias("rows_read"),
            F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
            F.count_if(~F.col("_known")).alias("rows_quarantined"))
            .select(F.lit(name).alias("table_name"), "*"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    out = out.select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("rows_read", "duplicate_rows", "rows_quarantined")])
    return out.withColumn("rows_kept", F.col("rows_read") - F.col("duplicate_rows")
                          - F.col("rows_quarantined"))
