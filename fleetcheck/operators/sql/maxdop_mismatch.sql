WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'max degree of parallelism' THEN value END) AS max_degree_of_parallelism_value,
    max(CASE WHEN lower(trim(name)) = 'max degree of parallelism' THEN value_in_use END) AS max_degree_of_parallelism_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
),
inst AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances),
online AS (
  SELECT instance_id, snapshot_ts,
         (SELECT count(*) FROM unnest(schedulers) AS t(s) WHERE s.scheduler_id <= 1048575 AND s.is_online) AS online_cpus,
         TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major
  FROM inst
),
mem AS (
  SELECT instance_id, snapshot_ts, n.memory_node_id, sum(n.online_scheduler_count) AS cpus
  FROM (SELECT instance_id, snapshot_ts, unnest(os_nodes) AS n FROM inst)
  WHERE n.node_id <> 64 AND n.memory_node_id <> 64
  GROUP BY ALL
),
layout AS (
  SELECT instance_id, snapshot_ts, count(*)::INTEGER AS numa_nodes, max(cpus)::INTEGER AS cpus_per_node
  FROM mem GROUP BY ALL
),
j AS (
  SELECT o.instance_id, o.snapshot_ts, o.major, l.numa_nodes AS n, l.cpus_per_node AS lp,
         CASE WHEN c.max_degree_of_parallelism_in_use = 0 THEN o.online_cpus
              ELSE c.max_degree_of_parallelism_in_use END AS effective
  FROM online o JOIN cfg c USING (instance_id, snapshot_ts)
  LEFT JOIN layout l USING (instance_id, snapshot_ts)
),
r AS (
  SELECT *, CASE
    WHEN major BETWEEN 10 AND 12 AND n >= 1 AND lp <= 8 THEN lp
    WHEN major BETWEEN 10 AND 12 AND n >= 1 AND lp > 8 THEN 8
    WHEN major > 12 AND n = 1 AND lp <= 8 THEN lp
    WHEN major > 12 AND n = 1 AND lp > 8 THEN 8
    WHEN major > 12 AND n > 1 AND lp <= 16 THEN lp
    WHEN major > 12 AND n > 1 AND lp > 16 AND lp // 2 <= 16 THEN lp // 2
    WHEN major > 12 AND n > 1 AND lp > 16 THEN 16 END AS recommended
  FROM j
)
SELECT instance_id, snapshot_ts, effective, n AS numa_nodes, lp AS cpus_per_node,
       CASE WHEN n = 1 THEN 8 ELSE 16 END AS threshold, recommended::INTEGER AS recommended
FROM r
WHERE effective = 1 OR coalesce(effective <> recommended, false)
