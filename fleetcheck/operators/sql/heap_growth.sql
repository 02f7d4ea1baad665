WITH h AS (SELECT instance_id, snapshot_ts, database_id, object_id, sum(row_count) AS heap_rows
           FROM index_partitions WHERE index_id = 0 GROUP BY ALL),
s AS (SELECT DISTINCT instance_id, snapshot_ts FROM index_partitions),
prev AS (SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_ts FROM s)
SELECT c.instance_id, c.snapshot_ts, c.database_id, c.object_id, c.heap_rows::BIGINT AS heap_rows,
       (c.heap_rows - b.heap_rows)::BIGINT AS growth
FROM h c JOIN prev USING (instance_id, snapshot_ts)
JOIN h b ON b.instance_id = c.instance_id AND b.snapshot_ts = prev.prev_ts
        AND b.database_id = c.database_id AND b.object_id = c.object_id
