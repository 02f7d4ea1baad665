SELECT instance_id, snapshot_ts,
  max(CASE WHEN lower(trim(name)) = 'affinity mask' THEN value END) AS affinity_mask_value,
  max(CASE WHEN lower(trim(name)) = 'affinity mask' THEN value_in_use END) AS affinity_mask_in_use,
  max(CASE WHEN lower(trim(name)) = 'affinity64 mask' THEN value END) AS affinity64_mask_value,
  max(CASE WHEN lower(trim(name)) = 'affinity64 mask' THEN value_in_use END) AS affinity64_mask_in_use,
  max(CASE WHEN lower(trim(name)) = 'affinity i/o mask' THEN value END) AS affinity_io_mask_value,
  max(CASE WHEN lower(trim(name)) = 'affinity i/o mask' THEN value_in_use END) AS affinity_io_mask_in_use,
  max(CASE WHEN lower(trim(name)) = 'affinity64 i/o mask' THEN value END) AS affinity64_io_mask_value,
  max(CASE WHEN lower(trim(name)) = 'affinity64 i/o mask' THEN value_in_use END) AS affinity64_io_mask_in_use,
  max(CASE WHEN lower(trim(name)) = 'cost threshold for parallelism' THEN value END) AS cost_threshold_for_parallelism_value,
  max(CASE WHEN lower(trim(name)) = 'cost threshold for parallelism' THEN value_in_use END) AS cost_threshold_for_parallelism_in_use,
  max(CASE WHEN lower(trim(name)) = 'lightweight pooling' THEN value END) AS lightweight_pooling_value,
  max(CASE WHEN lower(trim(name)) = 'lightweight pooling' THEN value_in_use END) AS lightweight_pooling_in_use,
  max(CASE WHEN lower(trim(name)) = 'remote admin connections' THEN value END) AS remote_admin_connections_value,
  max(CASE WHEN lower(trim(name)) = 'remote admin connections' THEN value_in_use END) AS remote_admin_connections_in_use,
  max(CASE WHEN lower(trim(name)) = 'optimize for ad hoc workloads' THEN value END) AS optimize_for_ad_hoc_workloads_value,
  max(CASE WHEN lower(trim(name)) = 'optimize for ad hoc workloads' THEN value_in_use END) AS optimize_for_ad_hoc_workloads_in_use,
  max(CASE WHEN lower(trim(name)) = 'max degree of parallelism' THEN value END) AS max_degree_of_parallelism_value,
  max(CASE WHEN lower(trim(name)) = 'max degree of parallelism' THEN value_in_use END) AS max_degree_of_parallelism_in_use,
  max(CASE WHEN lower(trim(name)) = 'max server memory (mb)' THEN value END) AS max_server_memory_mb_value,
  max(CASE WHEN lower(trim(name)) = 'max server memory (mb)' THEN value_in_use END) AS max_server_memory_mb_in_use
FROM configurations
GROUP BY instance_id, snapshot_ts
