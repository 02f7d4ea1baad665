WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances),
c AS (
  SELECT instance_id, snapshot_ts,
    (SELECT count(*) FROM unnest(schedulers) AS t(s) WHERE s.status = 'VISIBLE ONLINE' AND s.is_online)::INTEGER AS c
  FROM i
),
f AS (SELECT instance_id, snapshot_ts, count(*)::INTEGER AS f FROM db_files WHERE database_id = 2 AND type = 0 GROUP BY ALL),
j AS (SELECT c.instance_id, c.snapshot_ts, c.c, coalesce(f.f, 0) AS f, least(c.c, 8) AS r
      FROM c LEFT JOIN f USING (instance_id, snapshot_ts))
SELECT instance_id, snapshot_ts, f AS files, r AS recommended,
  CASE WHEN f > c THEN 'too many' WHEN f < r THEN 'too few'
       WHEN c > 8 AND f % 4 <> 0 THEN 'not a multiple of 4' END AS risk_label
FROM j WHERE f <> r
