WITH p AS (SELECT DISTINCT ON (instance_id, snapshot_ts, plan_handle) instance_id, snapshot_ts, plan_handle, usecounts FROM cached_plans),
s AS (SELECT DISTINCT instance_id, snapshot_ts FROM p),
prev AS (SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_ts FROM s)
SELECT c.instance_id, c.snapshot_ts, c.plan_handle, c.usecounts, c.usecounts - b.usecounts AS growth
FROM p c JOIN prev USING (instance_id, snapshot_ts)
JOIN p b ON b.instance_id = c.instance_id AND b.snapshot_ts = prev.prev_ts AND b.plan_handle = c.plan_handle
