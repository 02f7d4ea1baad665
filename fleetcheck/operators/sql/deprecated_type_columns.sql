WITH types AS (
  SELECT instance_id, snapshot_ts, database_id, t.system_type_id, t.user_type_id, t.name AS type_name
  FROM (SELECT instance_id, snapshot_ts, database_id, unnest(types) AS t FROM database_catalog WHERE database_id <> 3 AND source_database_id IS NULL AND database_id > 4 AND has_access)
)
SELECT c.instance_id, c.snapshot_ts, d.name AS database, c.schema_name, c.table_name, c.column_name, t.type_name
FROM table_columns c
JOIN database_catalog d ON d.instance_id = c.instance_id AND d.snapshot_ts = c.snapshot_ts AND d.database_id = c.database_id
JOIN types t ON t.instance_id = c.instance_id AND t.snapshot_ts = c.snapshot_ts AND t.database_id = c.database_id
            AND t.system_type_id = c.system_type_id
WHERE c.system_type_id IN (34, 35, 99) AND d.database_id <> 3 AND d.source_database_id IS NULL AND d.database_id > 4 AND d.has_access
