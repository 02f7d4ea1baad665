"""Parsed plans kept between runs: only new files are parsed, and results equal those of a full parse."""

from __future__ import annotations

import os

from fleetcheck.operators import plan_cache
from fleetcheck.plans.parsed_plans import parsed_plans
from fleetcheck.sources.tables import load_tables, read_table


def _written(folder) -> dict[str, int]:
    """Files that each run wrote below `folder`."""
    return {run.name: sum(1 for _ in run.glob("*.parquet")) for run in (folder / "plans").iterdir()}


def test_only_new_files_are_parsed(spark, data_dir, tmp_path):
    plans = read_table(spark, os.path.join(data_dir, "sf0.001"), "cached_plans")
    export, kept = str(tmp_path / "export"), tmp_path / "kept"

    def add(part: int) -> None:
        plans.where(f"crc32(plan_handle) % 3 = {part}").coalesce(1).write.mode("append").parquet(f"{export}/cached_plans")

    def check() -> None:
        t = load_tables(spark, export)
        got = parsed_plans(t, str(kept))
        want = plan_cache.parsed_plans(t.cached_plans)
        assert got.columns == want.columns and want.count() > 0
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

    add(0)
    check()
    first = _written(kept)
    check()
    assert _written(kept) == first
    add(1)
    check()
    after = _written(kept)
    assert len(after) == 2
    new = spark.read.parquet(*(str(kept / "plans" / run) for run in after.keys() - first.keys()))
    assert new.select("file").distinct().count() == 1

    # Files that were replaced are parsed again, and their old rows don't count.
    plans.where("crc32(plan_handle) % 3 = 2").write.mode("overwrite").parquet(f"{export}/cached_plans")
    check()
