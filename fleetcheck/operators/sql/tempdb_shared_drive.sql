WITH t AS (SELECT DISTINCT instance_id, snapshot_ts, upper(substr(physical_name, 1, 2)) AS drive
           FROM db_files WHERE database_id = 2)
SELECT f.instance_id, f.snapshot_ts, f.database_name AS database, f.name AS file_name, f.physical_name
FROM db_files f
WHERE f.database_id <> 2 AND EXISTS (SELECT 1 FROM t WHERE t.instance_id = f.instance_id
  AND t.snapshot_ts = f.snapshot_ts AND t.drive = upper(substr(f.physical_name, 1, 2)))
