SELECT DISTINCT instance_id, snapshot_ts, database_id, name,
  source_database_id IS NULL AS live,
  source_database_id IS NULL AND database_id > 4 AND coalesce(has_access, false) AS user_readable,
  source_database_id IS NULL AND database_id > 4 AND coalesce(state = 0, false) AS user_online,
  database_id > 4 AND coalesce(state = 0, false) AND coalesce(has_access, false)
    AND NOT coalesce(is_distributor, false) AND coalesce(updateability = 'READ_WRITE', false) AS user_writable,
  source_database_id IS NULL AND database_id NOT IN (2, 3) AND coalesce(state = 0, false) AS maintainable,
  coalesce(state = 0, false) AND coalesce(updateability = 'READ_WRITE', false)
    AND coalesce(user_access = 0, false) AND database_id > 4 AND coalesce(name <> 'rdsadmin', false) AS query_store
FROM database_catalog
WHERE database_id <> 3
