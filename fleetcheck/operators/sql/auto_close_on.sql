SELECT DISTINCT instance_id, snapshot_ts, database_id, name AS database
FROM database_catalog
WHERE database_id <> 3 AND source_database_id IS NULL AND is_auto_close_on = true
