WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances)
SELECT instance_id, snapshot_ts, server_name, product_version, product_level, update_level, build_type,
  edition, collation_name, service_name, start_time AS last_restart,
  (SELECT count(*) FROM unnest(schedulers) AS t(s) WHERE s.status = 'VISIBLE ONLINE' AND s.is_online)::INTEGER AS online_schedulers,
  (SELECT min(p.create_date) FROM unnest(principals) AS t(p)) AS install_date,
  CASE WHEN engine_edition = 5 THEN coalesce(elastic_pool_name, 'No') END AS elastic_pool
FROM i
