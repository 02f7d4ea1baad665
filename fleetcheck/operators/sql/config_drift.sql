WITH s AS (
  SELECT instance_id, lower(trim(name)) AS name, snapshot_ts, max(value) AS value
  FROM configurations GROUP BY ALL
),
w AS (SELECT *, lag(value) OVER (PARTITION BY instance_id, name ORDER BY snapshot_ts) AS old_value,
             row_number() OVER (PARTITION BY instance_id, name ORDER BY snapshot_ts) AS rn FROM s)
SELECT instance_id, name, snapshot_ts, old_value, value AS new_value
FROM w WHERE rn > 1 AND old_value IS DISTINCT FROM value
