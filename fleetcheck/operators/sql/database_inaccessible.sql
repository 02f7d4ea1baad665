WITH req AS (
  SELECT DISTINCT instance_id, snapshot_ts, r.database_id
  FROM (SELECT instance_id, snapshot_ts, unnest(requests) AS r FROM instances)
  WHERE r.blocking_session_id = 0 OR r.blocking_session_id = r.session_id
)
SELECT DISTINCT d.instance_id, d.snapshot_ts, d.database_id, d.name AS database, d.state_desc
FROM database_catalog d
WHERE d.database_id <> 3 AND d.state_desc NOT IN ('ONLINE', 'RESTORING')
  AND d.is_in_standby = false AND d.is_read_only = false AND coalesce(d.mirroring_role, 1) <> 2
  AND NOT EXISTS (SELECT 1 FROM req WHERE req.instance_id = d.instance_id
                  AND req.snapshot_ts = d.snapshot_ts AND req.database_id = d.database_id)
