SELECT DISTINCT instance_id, snapshot_ts, s.servicename, s.status_desc
FROM (SELECT instance_id, snapshot_ts, engine_edition, unnest(services) AS s FROM instances)
WHERE lower(s.servicename) LIKE 'sql server agent%' AND s.status <> 4 AND engine_edition <> 4
