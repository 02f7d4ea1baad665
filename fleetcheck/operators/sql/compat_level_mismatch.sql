WITH versions AS (
  SELECT DISTINCT instance_id, snapshot_ts,
         TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major,
         TRY_CAST(split_part(product_version, '.', 1) || '.' || split_part(product_version, '.', 2) AS DECIMAL(3,1)) AS major_minor
  FROM instances
)
SELECT DISTINCT d.instance_id, d.snapshot_ts, d.database_id, d.name AS database, d.compatibility_level
FROM database_catalog d JOIN versions v USING (instance_id, snapshot_ts)
WHERE d.database_id <> 3 AND d.source_database_id IS NULL AND d.compatibility_level <> v.major * 10
