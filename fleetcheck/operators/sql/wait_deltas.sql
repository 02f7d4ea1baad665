WITH w AS (
  SELECT instance_id, snapshot_ts, is_database_level, wait_type,
         sum(waiting_tasks_count) AS t, sum(wait_time_ms) AS w, sum(signal_wait_time_ms) AS s
  FROM (SELECT DISTINCT * FROM wait_stats) GROUP BY ALL
),
i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) instance_id, snapshot_ts, start_time FROM instances),
prev AS (SELECT instance_id, snapshot_ts, start_time,
                lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_ts,
                lag(start_time) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_start FROM i),
j AS (
  SELECT c.*, p.start_time, p.prev_start, coalesce(b.t, 0) AS pt, coalesce(b.w, 0) AS pw, coalesce(b.s, 0) AS ps
  FROM w c JOIN prev p ON p.instance_id = c.instance_id AND p.snapshot_ts = c.snapshot_ts AND p.prev_ts IS NOT NULL
  LEFT JOIN w b ON b.instance_id = c.instance_id AND b.snapshot_ts = p.prev_ts
               AND b.is_database_level = c.is_database_level AND b.wait_type = c.wait_type
)
SELECT instance_id, snapshot_ts, is_database_level, wait_type,
  (CASE WHEN same THEN t - pt ELSE t END)::BIGINT AS delta_tasks,
  (CASE WHEN same THEN w - pw ELSE w END)::BIGINT AS delta_wait_ms,
  (CASE WHEN same THEN s - ps ELSE s END)::BIGINT AS delta_signal_ms,
  (CASE WHEN same THEN w - pw ELSE w END) / 1000.0 AS seconds
FROM (SELECT *, coalesce(start_time = prev_start, false) AND t >= pt AND w >= pw AND s >= ps AS same FROM j)
