"""Findings kept current while telemetry exports stream in, late ones included.

Every table's export folder is watched.  A micro-batch only says which
snapshots received rows; those snapshots are re-audited from everything
received so far and their findings replace the earlier ones.  No row is
dropped for lateness: a plan row arriving days after its snapshot simply
triggers a re-audit of that snapshot.  Replaying a batch after a restart
re-audits the same snapshots and replaces their rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetcheck.config import AuditConfig
from fleetcheck.plans.audit import run_checks
from fleetcheck.plans.results import SnapshotBatch, result_table
from fleetcheck.sources import schemas
from fleetcheck.sources.sinks import finish_run, new_run, write_rows

K = schemas.K


def touched_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming (K) rows: one per arriving row of any telemetry table."""
    streams = [spark.readStream.schema(schemas.schema(name))
               .parquet(os.path.join(source_dir, name)).select(*K)
               for name in schemas.TELEMETRY_TABLES]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def start_findings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   cfg: AuditConfig | None = None, available_now: bool = True,
                   checks: Iterable[str] | None = None):
    """Start the stream keeping `table_dir` equal to the audit of all rows received."""

    def reaudit(batch: DataFrame, batch_id: int) -> None:
        run_id = new_run()
        due = write_rows(batch.select(*K).distinct(), table_dir, "touched_snapshots", run_id)
        findings = run_checks(SnapshotBatch(batch.sparkSession, source_dir, due), cfg, checks)
        write_rows(findings, table_dir, "findings", run_id)
        finish_run(due, table_dir, run_id)

    writer = (touched_snapshots(spark, source_dir).writeStream.foreachBatch(reaudit)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def findings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return result_table(spark, table_dir, "findings")
