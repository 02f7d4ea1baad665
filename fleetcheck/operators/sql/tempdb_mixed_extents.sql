WITH versions AS (
  SELECT DISTINCT instance_id, snapshot_ts,
         TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major,
         TRY_CAST(split_part(product_version, '.', 1) || '.' || split_part(product_version, '.', 2) AS DECIMAL(3,1)) AS major_minor
  FROM instances
), cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'default trace enabled' THEN value END) AS default_trace_enabled_value,
    max(CASE WHEN lower(trim(name)) = 'default trace enabled' THEN value_in_use END) AS default_trace_enabled_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
),
t AS (SELECT instance_id, snapshot_ts, bool_or(is_mixed_page_allocation_on) AS mixed FROM database_catalog WHERE database_id = 2 GROUP BY ALL)
SELECT v.instance_id, v.snapshot_ts, CAST(v.major_minor AS VARCHAR) AS version_label
FROM versions v LEFT JOIN t USING (instance_id, snapshot_ts) LEFT JOIN cfg c USING (instance_id, snapshot_ts)
WHERE (v.major >= 13 AND coalesce(t.mixed, false))
   OR (v.major < 13 AND NOT coalesce(c.default_trace_enabled_in_use = 1118, false))
