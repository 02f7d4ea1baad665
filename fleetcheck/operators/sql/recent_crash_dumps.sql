SELECT DISTINCT instance_id, snapshot_ts, d.creation_time, d.filename
FROM (SELECT instance_id, snapshot_ts, unnest(memory_dumps) AS d FROM instances)
WHERE d.creation_time > snapshot_ts - INTERVAL 30 DAY
