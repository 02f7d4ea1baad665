SELECT DISTINCT d.instance_id, d.snapshot_ts, d.database_id, d.name AS database
FROM database_catalog d
WHERE d.database_id <> 3 AND d.source_database_id IS NULL AND d.is_auto_update_stats_on = false
  AND d.state = 0 AND d.has_access = true
  AND NOT EXISTS (SELECT 1 FROM object_stats s
                  WHERE s.instance_id = d.instance_id AND s.snapshot_ts = d.snapshot_ts
                    AND s.database_id = d.database_id
                    AND s.last_updated > d.snapshot_ts - INTERVAL 1 MONTH)
