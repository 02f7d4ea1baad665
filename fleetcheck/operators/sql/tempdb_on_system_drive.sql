SELECT instance_id, snapshot_ts, name AS file_name, physical_name
FROM db_files WHERE database_id = 2 AND upper(physical_name) LIKE 'C:%'
