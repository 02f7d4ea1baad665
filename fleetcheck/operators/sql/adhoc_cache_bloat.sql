WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'optimize for ad hoc workloads' THEN value END) AS optimize_for_ad_hoc_workloads_value,
    max(CASE WHEN lower(trim(name)) = 'optimize for ad hoc workloads' THEN value_in_use END) AS optimize_for_ad_hoc_workloads_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
),
plans AS (SELECT DISTINCT ON (instance_id, snapshot_ts, plan_handle) * FROM cached_plans),
b AS (
  SELECT instance_id, snapshot_ts,
         sum(CASE WHEN objtype = 'Adhoc' AND usecounts = 1 THEN size_in_bytes ELSE 0 END) AS adhoc,
         sum(size_in_bytes) AS total
  FROM plans GROUP BY instance_id, snapshot_ts
)
SELECT b.instance_id, b.snapshot_ts,
       round(CAST(adhoc AS DECIMAL(38,10)) / CAST(total AS DECIMAL(38,10)), 2)::DECIMAL(5,2) AS adhoc_ratio,
       optimize_for_ad_hoc_workloads_in_use AS current_config
FROM b JOIN cfg USING (instance_id, snapshot_ts)
WHERE total <> 0 AND round(CAST(adhoc AS DECIMAL(38,10)) / CAST(total AS DECIMAL(38,10)), 2) > 0.5
  AND optimize_for_ad_hoc_workloads_in_use = 0
