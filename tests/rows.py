"""Builders for small hand-made telemetry frames (all values made up for tests)."""

from __future__ import annotations

import datetime as dt

from fleetcheck.sources import schemas

SNAP = dt.datetime(2024, 2, 15)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with the declared schema of `table`; missing fields are NULL."""
    ddl = schemas.schema(table)
    names = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    full = []
    for r in rows:
        r = {"instance_id": 1, "snapshot_ts": SNAP, **r}
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, ddl)


def config_rows(settings: dict, instance_id: int = 1, snapshot_ts=SNAP) -> list[dict]:
    out = []
    for i, (name, v) in enumerate(settings.items()):
        value, in_use = v if isinstance(v, tuple) else (v, v)
        out.append({"instance_id": instance_id, "snapshot_ts": snapshot_ts, "configuration_id": i,
                    "name": name, "value": value, "value_in_use": in_use, "minimum": 0,
                    "maximum": 2**31, "is_dynamic": True, "is_advanced": True})
    return out


def database(database_id: int, name: str | None = None, **kw) -> dict:
    base = {"database_id": database_id, "name": name or f"db{database_id}", "state": 0,
            "state_desc": "ONLINE", "source_database_id": None, "compatibility_level": 150,
            "user_access": 0, "page_verify_option_desc": "CHECKSUM",
            "is_auto_create_stats_on": True, "is_auto_update_stats_on": True,
            "is_auto_close_on": False, "is_auto_shrink_on": False, "is_in_standby": False,
            "is_read_only": False, "is_distributor": False, "is_query_store_on": True,
            "is_mixed_page_allocation_on": False, "has_access": True,
            "updateability": "READ_WRITE", "types": [], "sequences": [], "user_options": []}
    base.update(kw)
    return base


def instance(**kw) -> dict:
    base = {"server_name": "srv", "version_banner":
            "Microsoft SQL Server 2019 (RTM) - 15.0.2000.5 (X64) on Windows Server 2019 <X64>",
            "product_version": "15.0.2000.5", "engine_edition": 3, "start_time": dt.datetime(2024, 1, 1),
            "total_physical_memory_kb": 65536 * 1024, "max_workers_count": 704,
            "services": [], "memory_dumps": [], "trace_flags": [], "principals": [],
            "resource_stats": [], "schedulers": [], "os_nodes": [], "connections": [],
            "requests": [], "collection_errors": [], "collected_at": SNAP}
    base.update(kw)
    return base
