WITH boxes AS (SELECT DISTINCT instance_id, snapshot_ts FROM instances WHERE engine_edition BETWEEN 1 AND 4),
lines AS (
  SELECT l.* FROM error_log l JOIN boxes USING (instance_id, snapshot_ts)
  WHERE contains(l.text, 'detected') AND contains(l.text, 'socket')
),
first AS (SELECT instance_id, snapshot_ts, min(archive_number) AS archive_number FROM lines GROUP BY ALL)
SELECT DISTINCT l.instance_id, l.snapshot_ts, l.archive_number, l.log_date,
  trim(replace(l.text, 'This is an informational message; no user action is required.', '')) AS text
FROM lines l JOIN first f USING (instance_id, snapshot_ts, archive_number)
