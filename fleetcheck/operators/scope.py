"""Database scopes: which databases each family of checks reads.

The model database is never audited.  The scopes differ in small ways that
change results, so each is a separate flag rather than one notion of "user
database".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K, is_true
from fleetcheck.functions.reuse import per_input

MODEL_DATABASE_ID = 3
TEMP_DATABASE_ID = 2


@per_input
def audited_databases(database_catalog: DataFrame) -> DataFrame:
    """Catalog rows of every database except model."""
    return database_catalog.filter(F.col("database_id") != MODEL_DATABASE_ID)


def scope_flags() -> dict:
    """Scope name -> boolean column over a catalog row (NULL flags are false)."""
    db = F.col("database_id")
    state0 = F.coalesce(F.col("state") == 0, F.lit(False))
    read_write = F.coalesce(F.col("updateability") == "READ_WRITE", F.lit(False))
    live = F.col("source_database_id").isNull()
    return {
        "live": live,
        "user_readable": live & (db > 4) & is_true("has_access"),
        "user_online": live & (db > 4) & state0,
        "user_writable": (db > 4) & state0 & is_true("has_access")
        & ~is_true("is_distributor") & read_write,
        "maintainable": live & ~db.isin(2, 3) & state0,
        "query_store": state0 & read_write
        & F.coalesce(F.col("user_access") == 0, F.lit(False)) & (db > 4)
        & F.coalesce(F.col("name") != "rdsadmin", F.lit(False)),
    }


def database_scope(database_catalog: DataFrame) -> DataFrame:
    """One row per snapshot and database with a flag per scope."""
    flags = scope_flags()
    return audited_databases(database_catalog).select(
        *K, "database_id", "name", *[c.alias(n) for n, c in flags.items()])


@per_input
def in_scope(database_catalog: DataFrame, scope: str) -> DataFrame:
    """Audited catalog rows that belong to `scope`."""
    return audited_databases(database_catalog).filter(scope_flags()[scope])
