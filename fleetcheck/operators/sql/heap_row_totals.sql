WITH sums AS (
  SELECT instance_id, snapshot_ts, database_id, sum(row_count) AS total_rows,
         sum(CASE WHEN index_id = 0 THEN row_count ELSE 0 END) AS heap_rows
  FROM index_partitions WHERE index_id IN (0, 1) GROUP BY ALL
)
SELECT d.instance_id, d.snapshot_ts, d.database_id, d.name AS database,
       coalesce(s.total_rows, 0)::BIGINT AS total_rows, coalesce(s.heap_rows, 0)::BIGINT AS heap_rows
FROM database_catalog d LEFT JOIN sums s USING (instance_id, snapshot_ts, database_id)
WHERE d.database_id <> 3 AND d.source_database_id IS NULL AND d.database_id > 4 AND d.state = 0
