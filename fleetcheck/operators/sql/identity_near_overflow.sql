WITH dbs AS (
  SELECT instance_id, snapshot_ts, database_id, name, types
  FROM database_catalog
  WHERE database_id <> 3 AND database_id > 4 AND state = 0 AND coalesce(has_access, false)
    AND NOT coalesce(is_distributor, false) AND updateability = 'READ_WRITE'
),
types AS (
  SELECT instance_id, snapshot_ts, database_id, t.system_type_id AS system_type_id
  FROM (SELECT instance_id, snapshot_ts, database_id, unnest(types) AS t FROM dbs)
),
cols AS (
  SELECT *, CASE WHEN max_length = 1 THEN 256::HUGEINT
                 ELSE (1::HUGEINT << (8 * max_length - 1)) - 1 END AS mx
  FROM table_columns
  WHERE is_identity AND identity_last_value IS NOT NULL
),
pct AS (
  -- Percent used in hundredths, rounded half away from zero in integers.
  SELECT *, CASE WHEN identity_last_value >= 0
                 THEN (20000 * identity_last_value::HUGEINT + mx) // (2 * mx)
                 ELSE -((20000 * (-identity_last_value::HUGEINT) + mx) // (2 * mx)) END AS p100
  FROM cols
)
SELECT p.instance_id, p.snapshot_ts, d.name AS database,
  concat_ws('.', '[' || replace(p.schema_name, ']', ']]') || ']',
                 '[' || replace(p.table_name, ']', ']]') || ']',
                 '[' || replace(p.column_name, ']', ']]') || ']') AS quoted_column,
  p.identity_last_value AS last_value, p.mx::DECIMAL(38,0) AS max_value,
  (p.p100::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) AS pct_used
FROM pct p
JOIN dbs d ON d.instance_id = p.instance_id AND d.snapshot_ts = p.snapshot_ts AND d.database_id = p.database_id
JOIN types t ON t.instance_id = p.instance_id AND t.snapshot_ts = p.snapshot_ts AND t.database_id = p.database_id
            AND t.system_type_id = p.system_type_id
WHERE p.p100 > 8000
