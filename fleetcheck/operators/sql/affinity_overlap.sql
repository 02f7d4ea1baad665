WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'affinity mask' THEN value END) AS affinity_mask_value,
    max(CASE WHEN lower(trim(name)) = 'affinity mask' THEN value_in_use END) AS affinity_mask_in_use,
    max(CASE WHEN lower(trim(name)) = 'affinity i/o mask' THEN value END) AS affinity_io_mask_value,
    max(CASE WHEN lower(trim(name)) = 'affinity i/o mask' THEN value_in_use END) AS affinity_io_mask_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
)
SELECT instance_id, snapshot_ts, affinity_mask_value AS affinity_mask, affinity_io_mask_value AS affinity_io_mask
FROM cfg WHERE (affinity_mask_value & affinity_io_mask_value) <> 0
