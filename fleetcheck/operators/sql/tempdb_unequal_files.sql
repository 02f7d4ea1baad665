SELECT instance_id, snapshot_ts, count(*)::INTEGER AS files, count(DISTINCT size)::INTEGER AS distinct_sizes
FROM db_files WHERE database_id = 2 AND type_desc IS DISTINCT FROM 'LOG'
GROUP BY ALL HAVING count(DISTINCT size) > 1
