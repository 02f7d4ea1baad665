"""Declared schemas of the exported telemetry tables.

Every table is read with one of these schemas, so a file whose columns drift
from the export format fails loudly at read time instead of producing silent
NULLs further down.  Keys are `(instance_id, snapshot_ts)` (`K`) plus the
table's own identifiers.
"""

from __future__ import annotations

K = ["instance_id", "snapshot_ts"]

INSTANCES = """
instance_id bigint, snapshot_ts timestamp_ntz, server_name string, machine_name string,
service_name string, version_banner string, product_version string, product_level string,
update_level string, build_type string, edition string, engine_edition int,
collation_name string, host_distribution string, host_release string,
virtual_machine_type_desc string, service_tier string, hardware_generation string,
elastic_pool_name string, socket_count int, cores_per_socket int, cpu_count int,
numa_node_count int, physical_memory_kb bigint, total_physical_memory_kb bigint,
max_workers_count int, start_time timestamp_ntz, is_clustered boolean,
is_hadr_enabled boolean, hadr_manager_status int, is_integrated_security_only boolean,
filestream_level int, is_xtp_supported boolean, is_fulltext_installed boolean,
is_polybase_installed boolean, is_advanced_analytics_installed boolean, clr_version string,
tempdb_autogrow_all_files boolean,
services array<struct<servicename: string, status: int, status_desc: string>>,
memory_dumps array<struct<filename: string, creation_time: timestamp_ntz>>,
trace_flags array<struct<trace_flag: int, status: int, is_global: boolean>>,
principals array<struct<name: string, create_date: timestamp_ntz>>,
resource_stats array<struct<end_time: timestamp_ntz, cpu_limit: decimal(9,2), dtu_limit: int>>,
schedulers array<struct<scheduler_id: int, parent_node_id: int, status: string,
    is_online: boolean, load_factor: int>>,
os_nodes array<struct<node_id: int, memory_node_id: int, node_state_desc: string,
    cpu_count: int, online_scheduler_count: int, active_worker_count: int,
    avg_load_balance: int>>,
connections array<struct<session_id: int, node_affinity: int, net_transport: string,
    protocol_type: string, is_collector: boolean>>,
requests array<struct<session_id: int, database_id: int, blocking_session_id: int>>,
collection_errors array<struct<source_table: string, error_number: int,
    error_message: string, error_severity: int, error_state: int,
    is_deadlock_retry: boolean, resolved: boolean>>,
collected_at timestamp_ntz
"""

CONFIGURATIONS = """
instance_id bigint, snapshot_ts timestamp_ntz, configuration_id int, name string,
value bigint, value_in_use bigint, minimum bigint, maximum bigint, is_dynamic boolean,
is_advanced boolean
"""

DATABASE_CATALOG = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, name string, state int,
state_desc string, source_database_id int, compatibility_level int, user_access int,
page_verify_option_desc string, is_auto_create_stats_on boolean,
is_auto_update_stats_on boolean, is_auto_close_on boolean, is_auto_shrink_on boolean,
is_in_standby boolean, is_read_only boolean, is_distributor boolean,
is_query_store_on boolean, is_mixed_page_allocation_on boolean, has_access boolean,
updateability string, mirroring_role int, qs_actual_state int, qs_actual_state_desc string,
qs_desired_state int, qs_desired_state_desc string, qs_readonly_reason int,
types array<struct<system_type_id: int, user_type_id: int, name: string>>,
sequences array<struct<schema_name: string, name: string, current_value: decimal(38,0),
    maximum_value: decimal(38,0), is_cycling: boolean>>,
user_options array<struct<set_option: string, value: string>>
"""

CACHED_PLANS = """
instance_id bigint, snapshot_ts timestamp_ntz, plan_handle string, database_id int,
cacheobjtype string, objtype string, usecounts bigint, size_in_bytes bigint,
query_plan string, collected_at timestamp_ntz
"""

WAIT_STATS = """
instance_id bigint, snapshot_ts timestamp_ntz, is_database_level boolean, wait_type string,
waiting_tasks_count bigint, wait_time_ms bigint, signal_wait_time_ms bigint
"""

ERROR_LOG = """
instance_id bigint, snapshot_ts timestamp_ntz, archive_number int, log_date timestamp_ntz,
process_info string, text string
"""

DB_FILES = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, database_name string,
file_id int, name string, physical_name string, type int, type_desc string, size bigint
"""

TABLE_COLUMNS = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, object_id bigint,
schema_name string, table_name string, column_id int, column_name string,
system_type_id int, user_type_id int, max_length int, is_identity boolean,
identity_last_value decimal(38,0)
"""

INDEX_PARTITIONS = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, object_id bigint,
index_id int, index_name string, index_type int, is_disabled boolean,
key_column_ids array<int>, partition_number int, row_count bigint, page_count bigint,
avg_fragmentation_in_percent double
"""

FOREIGN_KEYS = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, object_id bigint,
name string, parent_object_id bigint, referenced_object_id bigint,
parent_column_ids array<int>
"""

OBJECT_STATS = """
instance_id bigint, snapshot_ts timestamp_ntz, database_id int, object_id bigint,
stats_id int, name string, last_updated timestamp_ntz
"""

RELEASE_PAGES = "page_id bigint, url string, html string, fetched_at timestamp_ntz"

DDL = {
    "instances": INSTANCES,
    "configurations": CONFIGURATIONS,
    "database_catalog": DATABASE_CATALOG,
    "cached_plans": CACHED_PLANS,
    "wait_stats": WAIT_STATS,
    "error_log": ERROR_LOG,
    "db_files": DB_FILES,
    "table_columns": TABLE_COLUMNS,
    "index_partitions": INDEX_PARTITIONS,
    "foreign_keys": FOREIGN_KEYS,
    "object_stats": OBJECT_STATS,
    "release_pages": RELEASE_PAGES,
}

# Columns that identify a row: two rows equal on these are copies of one
# exported row.  None means only a whole-row comparison identifies a copy.
ROW_KEYS: dict[str, list[str] | None] = {
    "instances": K,
    "configurations": K + ["configuration_id"],
    "database_catalog": K + ["database_id"],
    "cached_plans": K + ["plan_handle"],
    "wait_stats": None,
    "error_log": None,
    "db_files": K + ["database_id", "file_id"],
    "table_columns": K + ["database_id", "object_id", "column_id"],
    "index_partitions": K + ["database_id", "object_id", "index_id", "partition_number"],
    "foreign_keys": K + ["database_id", "object_id"],
    "object_stats": K + ["database_id", "object_id", "stats_id"],
    "release_pages": ["page_id"],
}

# Tables without a snapshot key.
LOOKUP_TABLES = {"release_pages"}

TELEMETRY_TABLES = [n for n in DDL if n not in LOOKUP_TABLES]


def schema(name: str) -> str:
    """The declared schema of table `name` as one DDL string."""
    return " ".join(DDL[name].split())
