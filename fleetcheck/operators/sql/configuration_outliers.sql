WITH latest AS (
  SELECT instance_id, snapshot_ts, lower(trim(name)) AS name, max(value_in_use) AS value_in_use
  FROM configurations c
  WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM configurations o WHERE o.instance_id = c.instance_id)
  GROUP BY ALL HAVING max(value_in_use) IS NOT NULL
),
usual AS (
  SELECT name, value_in_use AS usual_value, count(*) AS instances_with_usual,
         (SELECT count(*) FROM latest a WHERE a.name = l.name) AS instances
  FROM latest l GROUP BY ALL
)
SELECT l.instance_id, l.snapshot_ts, name, l.value_in_use, u.usual_value, u.instances, u.instances_with_usual
FROM latest l JOIN usual u USING (name)
WHERE u.instances_with_usual * 2 > u.instances AND l.value_in_use <> u.usual_value
