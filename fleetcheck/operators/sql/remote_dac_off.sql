WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'remote admin connections' THEN value END) AS remote_admin_connections_value,
    max(CASE WHEN lower(trim(name)) = 'remote admin connections' THEN value_in_use END) AS remote_admin_connections_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
)
SELECT instance_id, snapshot_ts, remote_admin_connections_value AS value
FROM cfg WHERE remote_admin_connections_value = 0
