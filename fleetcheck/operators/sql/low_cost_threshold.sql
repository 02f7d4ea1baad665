WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'cost threshold for parallelism' THEN value END) AS cost_threshold_for_parallelism_value,
    max(CASE WHEN lower(trim(name)) = 'cost threshold for parallelism' THEN value_in_use END) AS cost_threshold_for_parallelism_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
)
SELECT instance_id, snapshot_ts, cost_threshold_for_parallelism_in_use AS current_value
FROM cfg WHERE cost_threshold_for_parallelism_in_use <= 5
