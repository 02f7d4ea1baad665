SELECT DISTINCT instance_id, snapshot_ts, database_id,
       '[' || replace(name, ']', ']]') || ']' AS quoted_database,
       CASE WHEN page_verify_option_desc = 'NONE' THEN 'Disabled' ELSE page_verify_option_desc END AS set_option
FROM database_catalog
WHERE database_id <> 3 AND page_verify_option_desc <> 'CHECKSUM'
