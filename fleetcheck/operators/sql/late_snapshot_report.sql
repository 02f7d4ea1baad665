WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) instance_id, snapshot_ts, collected_at FROM instances),
p AS (SELECT DISTINCT ON (instance_id, snapshot_ts, plan_handle) instance_id, snapshot_ts, collected_at FROM cached_plans),
u AS (SELECT 'instances' AS table_name, * FROM i UNION ALL SELECT 'cached_plans', * FROM p)
SELECT instance_id, snapshot_ts, table_name, count(*) AS late_rows,
       max(date_diff('hour', snapshot_ts, collected_at))::BIGINT AS max_delay_hours
FROM u WHERE collected_at > snapshot_ts + INTERVAL 1 DAY
GROUP BY ALL
