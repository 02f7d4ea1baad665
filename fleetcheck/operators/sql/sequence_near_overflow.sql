WITH s AS (
  SELECT instance_id, snapshot_ts, name AS database, unnest(sequences) AS q
  FROM database_catalog WHERE database_id <> 3 AND database_id > 4 AND state = 0 AND has_access AND NOT is_distributor AND updateability = 'READ_WRITE'
),
v AS (
  SELECT *, q.current_value::HUGEINT AS cur, q.maximum_value::HUGEINT AS mx
  FROM s WHERE q.is_cycling = false
),
p AS (
  -- Percent used in hundredths, rounded half away from zero in integers.
  SELECT *, CASE WHEN mx <> 0 THEN
    sign(cur) * sign(mx) * ((20000 * abs(cur) + abs(mx)) // (2 * abs(mx))) END AS h
  FROM v
)
SELECT instance_id, snapshot_ts, database,
       '[' || replace(q.schema_name, ']', ']]') || '].[' || replace(q.name, ']', ']]') || ']' AS quoted_sequence,
       q.current_value AS last_value, q.maximum_value AS max_value,
       (h::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) AS pct_used
FROM p WHERE h > 8000
