"""Schema-object checks over the column, index and key catalogs.

Object ids are unique only within one database of one snapshot, so every
join here is keyed by `K`, `database_id` and the object id.  That key also
spreads a hot instance's catalog rows evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcheck.functions.columns import (K, explode_entries, hundredths_to_percent, is_false,
                                          is_true, percent_hundredths, quotename)
from fleetcheck.operators.scope import in_scope

DB = K + ["database_id"]
DEPRECATED_TYPE_IDS = [34, 35, 99]  # image, text, ntext


def _scoped(database_catalog: DataFrame, scope: str) -> DataFrame:
    return in_scope(database_catalog, scope).select(*DB, F.col("name").alias("database"))


def _types(database_catalog: DataFrame, scope: str) -> DataFrame:
    return explode_entries(in_scope(database_catalog, scope).select(*DB, "types"), "types",
                           keep=DB).withColumnRenamed("name", "type_name")


def _type_match(corrected: bool) -> list[str]:
    return ["user_type_id"] if corrected else ["system_type_id"]


def deprecated_type_columns(database_catalog: DataFrame, table_columns: DataFrame,
                            corrected: bool = False) -> DataFrame:
    """Columns typed image, text or ntext in readable user databases.

    Types are matched on `system_type_id`, so an alias type over one of them
    repeats the column (as the audit has always counted); `corrected`
    matches on `user_type_id` instead.
    """
    cols = table_columns.filter(F.col("system_type_id").isin(DEPRECATED_TYPE_IDS))
    types = _types(database_catalog, "user_readable")
    on = _type_match(corrected)
    types = types.select(*DB, *on, "type_name")
    return (cols.join(_scoped(database_catalog, "user_readable"), DB)
            .join(types, DB + on)
            .select(*K, "database", "schema_name", "table_name", "column_name", "type_name"))


def _name_lists(ids: DataFrame, id_col: str, group: list[str], table_columns: DataFrame,
                object_col: str) -> DataFrame:
    """Comma list of bracketed column names in list order for each group."""
    names = table_columns.select(*DB, F.col("object_id").alias(object_col), "column_id",
                                 "column_name")
    exploded = ids.select(*group, object_col, F.posexplode(id_col).alias("pos", "column_id"))
    named = exploded.join(names, DB + [object_col, "column_id"])
    return (named.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct("pos", quotename("column_name").alias("q"))))
                 .alias("_l"))
            .select(*group, F.array_join(F.transform("_l", lambda e: e["q"]), ",").alias("names")))


def _like_prefix(value: str, pattern_list: str) -> str:
    # Brackets of the quoted names become one-character wildcards, and the
    # match ignores case as the server collation does.
    pat = (f"concat(replace(replace(replace(lower({pattern_list}), '\\\\', '\\\\\\\\'), '[', '_'),"
           f" ']', '_'), '%')")
    return f"lower({value}) LIKE {pat}"


def unindexed_foreign_keys(database_catalog: DataFrame, foreign_keys: DataFrame,
                           index_partitions: DataFrame, table_columns: DataFrame,
                           corrected: bool = False) -> DataFrame:
    """Foreign keys in writable user databases whose child table has no index
    whose key list starts with the foreign key's columns, or is a prefix of them.

    Lists are compared as comma-joined bracketed names with a loose LIKE, so
    `[Cust]` is covered by an index on `[CustName]`; `corrected` compares the
    column-id arrays exactly.
    """
    fks = (foreign_keys.join(_scoped(database_catalog, "user_writable"), DB)
           .select(*DB, F.col("object_id").alias("fk_id"), F.col("name").alias("fk_name"),
                   F.col("parent_object_id").alias("table_id"),
                   F.col("referenced_object_id").alias("ref_id"), "parent_column_ids", "database"))
    # Only tables with a foreign key need their indexes' column lists.
    idx = (index_partitions.filter(F.col("index_id") > 0).withColumnRenamed("object_id", "table_id")
           .join(fks.select(*DB, "table_id"), DB + ["table_id"], "left_semi")
           .groupBy(*DB, "table_id", "index_id")
           .agg(F.max("key_column_ids").alias("key_column_ids")))
    fk_lists = _name_lists(fks, "parent_column_ids", DB + ["fk_id"], table_columns, "table_id")
    fks = fks.join(fk_lists, DB + ["fk_id"], "left")
    if corrected:
        shared = F.least(F.size("i.key_column_ids"), F.size("f.parent_column_ids"))
        covered = (shared > 0) & (F.slice("i.key_column_ids", 1, shared) == F.slice("f.parent_column_ids", 1, shared))
        cond = [F.col(f"f.{c}") == F.col(f"i.{c}") for c in DB + ["table_id"]] + [covered]
        unmatched = fks.alias("f").join(idx.alias("i"), cond, "left_anti")
    else:
        idx_lists = _name_lists(idx, "key_column_ids", DB + ["table_id", "index_id"],
                                table_columns, "table_id")
        covered = (F.expr(_like_prefix("i.names", "f.names"))
                   | F.expr(_like_prefix("f.names", "i.names")))
        cond = [F.col(f"f.{c}") == F.col(f"i.{c}") for c in DB + ["table_id"]] + [covered]
        unmatched = fks.alias("f").join(idx_lists.alias("i"), cond, "left_anti")
    tables = (table_columns.select(*DB, "object_id", "schema_name", "table_name")
              .dropDuplicates(DB + ["object_id"]))
    child = tables.select(*DB, F.col("object_id").alias("table_id"), "schema_name", "table_name")
    ref = tables.select(*DB, F.col("object_id").alias("ref_id"),
                        F.col("schema_name").alias("ref_schema_name"),
                        F.col("table_name").alias("ref_table_name"))
    return (unmatched.join(child, DB + ["table_id"], "left").join(ref, DB + ["ref_id"], "left")
            .select(*K, "database_id", "database", "schema_name", "table_name", "fk_name",
                    F.col("names").alias("fk_columns"), "ref_schema_name", "ref_table_name"))


def _heap_rows(index_partitions: DataFrame) -> DataFrame:
    return (index_partitions.filter(F.col("index_id") == 0)
            .groupBy(*DB, "object_id").agg(F.sum("row_count").alias("row_count")))


def large_heaps(database_catalog: DataFrame, index_partitions: DataFrame,
                table_columns: DataFrame, threshold: int = 200_000) -> DataFrame:
    """Heap tables of online user databases holding more than `threshold` rows."""
    names = (table_columns.select(*DB, "object_id", "schema_name", "table_name")
             .dropDuplicates(DB + ["object_id"]))
    return (_heap_rows(index_partitions).filter(F.col("row_count") > threshold)
            .join(_scoped(database_catalog, "user_online"), DB)
            .join(names, DB + ["object_id"], "left")
            .select(*K, "database_id", "object_id", "database", "schema_name", "table_name",
                    "row_count"))


def heap_row_totals(database_catalog: DataFrame, index_partitions: DataFrame) -> DataFrame:
    """Per online user database: rows in heaps and clustered indexes, and in heaps alone."""
    sums = (index_partitions.filter(F.col("index_id").isin(0, 1))
            .groupBy(*DB).agg(F.sum("row_count").alias("total_rows"),
                              F.sum(F.when(F.col("index_id") == 0, F.col("row_count"))
                                    .otherwise(0)).alias("heap_rows")))
    return (_scoped(database_catalog, "user_online").join(sums, DB, "left")
            .select(*DB, "database", F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    F.coalesce("heap_rows", F.lit(0)).cast("bigint").alias("heap_rows")))


#: One limit for each byte length whose limit fits 38 digits.
IDENTITY_LIMITS = [256, *(2 ** (8 * size - 1) - 1 for size in range(2, 16))]


def identity_limit(max_length: Column) -> Column:
    """The largest value of an identity column of this byte length; NULL if it has over 38 digits."""
    return F.get(F.array(*(F.lit(str(limit)).cast("decimal(38,0)") for limit in IDENTITY_LIMITS)), max_length - 1)


def identity_exhaustion_forecast(database_catalog: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Days left until each growing identity column of a writable user database has used up its type's range.

    Growth is measured between a column's earliest and latest snapshot with a
    value.  One aggregate finds both, so a column's history is never sorted or
    held; columns seen once or not growing have no row.
    """
    column = ["instance_id", "database_id", "object_id", "column_id"]
    seen = (table_columns.filter(is_true("is_identity") & F.col("identity_last_value").isNotNull())
            .join(_scoped(database_catalog, "user_writable"), DB)
            .groupBy(*column)
            .agg(F.min(F.struct("snapshot_ts", "identity_last_value")).alias("a"),
                 F.max(F.struct("snapshot_ts", "identity_last_value", "max_length", "database",
                                "schema_name", "table_name", "column_name")).alias("b")))
    days = F.timestamp_diff("MICROSECOND", F.col("a.snapshot_ts"), F.col("b.snapshot_ts")) / F.lit(86_400_000_000)
    last, length = F.col("b.identity_last_value"), F.col("b.max_length")
    grown = F.coalesce(F.try_subtract(last, F.col("a.identity_last_value")).cast("double"),
                       last.cast("double") - F.col("a.identity_last_value").cast("double"))
    left = F.coalesce(F.try_subtract(identity_limit(length), last).cast("double"),
                      F.pow(F.lit(2.0), length * 8 - 1) - 1 - last.cast("double"))
    return (seen.filter(last > F.col("a.identity_last_value"))
            .withColumn("growth_per_day", grown / days)
            .select(*column, "b.database", "b.schema_name", "b.table_name", "b.column_name",
                    F.col("a.snapshot_ts").alias("first_seen"), F.col("b.snapshot_ts").alias("last_seen"),
                    last.alias("last_value"), "growth_per_day",
                    (F.greatest(left, F.lit(0.0)) / F.col("growth_per_day")).alias("days_left")))


def identity_near_overflow(database_catalog: DataFrame, table_columns: DataFrame,
                           threshold: float = 80.0, corrected: bool = False) -> DataFrame:
    """Identity columns that used more than 80 % of their type's range.

    The limit follows the column's byte length: 256 for one byte, else
    2^(8*bytes-1)-1.  The share is exact whenever the limit fits 38 digits
    (every integer type and decimals up to 15 bytes); wider decimal
    identities fall back to doubles.
    """
    cols = table_columns.filter(is_true("is_identity") & F.col("identity_last_value").isNotNull())
    ml = F.col("max_length")
    max_value = identity_limit(ml)
    last = F.col("identity_last_value")
    wide_max = F.pow(F.lit(2.0), ml * 8 - 1) - 1
    approx = F.round(last.cast("double") * 100 / wide_max, 2) * 100
    h = F.coalesce(percent_hundredths(last, F.col("_max")), approx.cast("decimal(38,0)"))
    on = _type_match(corrected)
    types = _types(database_catalog, "user_writable").select(*DB, *on)
    return (cols.withColumn("_max", max_value).withColumn("_h", h)
            .filter(F.col("_h") > F.lit(threshold) * 100)
            .join(_scoped(database_catalog, "user_writable"), DB)
            .join(types, DB + on)
            .select(*K, "database",
                    F.concat_ws(".", quotename("schema_name"), quotename("table_name"),
                                quotename("column_name")).alias("quoted_column"),
                    last.alias("last_value"), F.col("_max").alias("max_value"),
                    hundredths_to_percent(F.col("_h")).alias("pct_used")))


def sequence_near_overflow(database_catalog: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Non-cycling sequences in writable user databases past 80 % of their maximum."""
    seqs = explode_entries(in_scope(database_catalog, "user_writable")
                           .select(*K, F.col("name").alias("database"), "sequences"),
                           "sequences", keep=K + ["database"])
    h = percent_hundredths(F.col("current_value"), F.col("maximum_value"))
    return (seqs.filter(is_false("is_cycling")).withColumn("_h", h)
            .filter(F.col("_h") > F.lit(threshold) * 100)
            .withColumn("pct_used", hundredths_to_percent(F.col("_h")))
            .select(*K, "database",
                    F.concat_ws(".", quotename("schema_name"), quotename("name"))
                    .alias("quoted_sequence"),
                    F.col("current_value").alias("last_value"),
                    F.col("maximum_value").alias("max_value"), "pct_used"))


def fragmented_indexes(database_catalog: DataFrame, index_partitions: DataFrame,
                       min_pages: int = 1000, min_fragmentation: float = 70.0) -> DataFrame:
    """Enabled single-partition indexes of maintainable databases that are
    larger than `min_pages` and more than `min_fragmentation` % fragmented."""
    idx = (index_partitions.filter((F.col("index_id") > 0) & is_false("is_disabled"))
           .groupBy(*DB, "object_id", "index_id")
           .agg(F.count("*").alias("_parts"), F.first("index_name").alias("index_name"),
                F.first("page_count").alias("page_count"),
                F.first("avg_fragmentation_in_percent").alias("avg_fragmentation_in_percent")))
    return (idx.filter((F.col("_parts") == 1) & (F.col("page_count") > min_pages)
                       & (F.col("avg_fragmentation_in_percent") > min_fragmentation))
            .join(in_scope(database_catalog, "maintainable").select(*DB), DB, "left_semi")
            .select(*DB, "object_id", "index_id", "index_name", "page_count",
                    "avg_fragmentation_in_percent"))


def redundant_indexes(index_partitions: DataFrame) -> DataFrame:
    """Nonclustered indexes whose key columns another enabled index of the table starts with, and their pages.

    Each index offers every beginning of its key columns, and an index is
    redundant if the longest list offered for its own columns comes from
    another one.  So indexes are never compared in pairs.
    """
    table = DB + ["object_id"]
    facts = F.struct("index_name", "index_type", "is_disabled", "key_column_ids")
    indexes = (index_partitions.groupBy(*table, "index_id")
               .agg(F.min_by(facts, "partition_number").alias("i"), F.sum("page_count").alias("page_count"))
               .select(*table, "index_id", "page_count", "i.*")
               .filter(~F.col("is_disabled") & F.col("index_type").isin(1, 2) & (F.size("key_column_ids") > 0)))
    columns = F.size("key_column_ids")
    offered = indexes.select("*", F.explode(F.sequence(F.lit(1), columns)).alias("length")).withColumn(
        "beginning", F.slice("key_column_ids", 1, F.col("length")))
    longest_first = F.struct(columns.alias("columns"), (-F.col("index_id")).alias("id"))
    same_beginning = Window.partitionBy(*table, "beginning")
    return (offered.withColumn("covered_by", -F.max(longest_first).over(same_beginning)["id"])
            .filter((F.col("length") == columns) & (F.col("index_type") == 2) & (F.col("covered_by") != F.col("index_id")))
            .select(*table, "index_id", "index_name", "covered_by", "page_count"))
