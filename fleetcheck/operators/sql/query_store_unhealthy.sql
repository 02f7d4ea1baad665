SELECT DISTINCT instance_id, snapshot_ts, database_id, name AS database,
       qs_actual_state_desc AS actual_state_desc, qs_desired_state_desc AS desired_state_desc,
       qs_readonly_reason AS readonly_reason
FROM database_catalog
WHERE database_id <> 3 AND database_id > 4 AND state = 0 AND updateability = 'READ_WRITE' AND user_access = 0 AND name <> 'rdsadmin' AND is_query_store_on = true
  AND (coalesce(qs_actual_state_desc = 'ERROR', false)
       OR coalesce(qs_actual_state <> qs_desired_state, false)
       OR coalesce(qs_readonly_reason <> 0, false))
