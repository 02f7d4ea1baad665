WITH heaps AS (
  SELECT instance_id, snapshot_ts, database_id, object_id, sum(row_count) AS row_count
  FROM index_partitions WHERE index_id = 0 GROUP BY ALL HAVING sum(row_count) > 200000
),
names AS (SELECT DISTINCT ON (instance_id, snapshot_ts, database_id, object_id)
            instance_id, snapshot_ts, database_id, object_id, schema_name, table_name FROM table_columns)
SELECT h.instance_id, h.snapshot_ts, h.database_id, h.object_id, d.name AS database, n.schema_name, n.table_name, h.row_count::BIGINT AS row_count
FROM heaps h
JOIN database_catalog d USING (instance_id, snapshot_ts, database_id)
LEFT JOIN names n USING (instance_id, snapshot_ts, database_id, object_id)
WHERE d.database_id <> 3 AND d.source_database_id IS NULL AND d.database_id > 4 AND d.state = 0
