WITH seen AS (
  SELECT c.*, d.name AS database, row_number() OVER (k ORDER BY c.snapshot_ts) AS first_place, row_number() OVER (k ORDER BY c.snapshot_ts DESC) AS last_place
  FROM table_columns c JOIN database_catalog d USING (instance_id, snapshot_ts, database_id)
  WHERE c.is_identity AND c.identity_last_value IS NOT NULL AND d.database_id > 4 AND d.state = 0 AND d.has_access
    AND NOT d.is_distributor AND d.updateability = 'READ_WRITE'
  WINDOW k AS (PARTITION BY c.instance_id, c.database_id, c.object_id, c.column_id)
), grown AS (
  SELECT b.*, a.snapshot_ts AS first_seen,
         (b.identity_last_value - a.identity_last_value)::DOUBLE / (date_diff('microsecond', a.snapshot_ts, b.snapshot_ts) / 86400e6) AS growth_per_day
  FROM seen a JOIN seen b USING (instance_id, database_id, object_id, column_id)
  WHERE a.first_place = 1 AND b.last_place = 1 AND b.identity_last_value > a.identity_last_value
)
SELECT instance_id, database_id, object_id, column_id, database, schema_name, table_name, column_name, first_seen,
       snapshot_ts AS last_seen, identity_last_value AS last_value, growth_per_day,
       greatest((CASE WHEN max_length = 1 THEN 256 ELSE pow(2, 8 * max_length - 1) - 1 END) - identity_last_value::DOUBLE, 0) / growth_per_day AS days_left
FROM grown
