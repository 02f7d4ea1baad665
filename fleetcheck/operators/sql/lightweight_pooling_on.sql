WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'lightweight pooling' THEN value END) AS lightweight_pooling_value,
    max(CASE WHEN lower(trim(name)) = 'lightweight pooling' THEN value_in_use END) AS lightweight_pooling_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
)
SELECT instance_id, snapshot_ts, lightweight_pooling_value AS value
FROM cfg WHERE lightweight_pooling_value <> 0
