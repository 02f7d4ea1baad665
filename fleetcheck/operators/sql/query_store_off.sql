SELECT DISTINCT instance_id, snapshot_ts, database_id, name AS database, state_desc
FROM database_catalog
WHERE database_id <> 3 AND database_id > 4 AND state = 0 AND updateability = 'READ_WRITE' AND user_access = 0 AND name <> 'rdsadmin' AND is_query_store_on = false
