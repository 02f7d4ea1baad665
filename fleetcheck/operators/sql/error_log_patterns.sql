WITH lines AS (SELECT DISTINCT instance_id, log_date, process_info, text FROM error_log),
named AS (SELECT *, regexp_replace(lower(text), '''[^'']*''', '''?''', 'g') AS message FROM lines),
numbered AS (SELECT *, regexp_replace(message, '[\p{L}\p{Nd}_]*[0-9][\p{L}\p{Nd}_]*', '#', 'g') AS pattern FROM named)
SELECT trim(regexp_replace(pattern, '\s+', ' ', 'g')) AS pattern, count(*) AS lines, count(DISTINCT instance_id) AS instances,
       min(log_date) AS first_seen, max(log_date) AS last_seen
FROM numbered GROUP BY 1
