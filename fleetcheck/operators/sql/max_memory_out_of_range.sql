WITH cfg AS (
  SELECT instance_id, snapshot_ts,
    max(CASE WHEN lower(trim(name)) = 'max server memory (mb)' THEN value END) AS max_server_memory_mb_value,
    max(CASE WHEN lower(trim(name)) = 'max server memory (mb)' THEN value_in_use END) AS max_server_memory_mb_in_use
  FROM configurations GROUP BY instance_id, snapshot_ts
),
v AS (
  SELECT DISTINCT instance_id, snapshot_ts, total_physical_memory_kb, max_workers_count,
    CASE WHEN contains(version_banner, '<X86>') THEN 'X86' WHEN contains(version_banner, '<X64>') THEN 'X64'
         WHEN contains(version_banner, '<IA64>') THEN 'IA64' END AS os_arch,
    CASE WHEN contains(version_banner, '(X86)') THEN 'X86' WHEN contains(version_banner, '(X64)') THEN 'X64'
         WHEN contains(version_banner, '(IA64)') THEN 'IA64' END AS sql_arch
  FROM instances
),
s AS (
  SELECT *, CASE WHEN os_arch = 'X86' AND sql_arch = 'X86' THEN 0.5
                 WHEN os_arch = 'X64' AND sql_arch = 'X86' THEN 0.75
                 WHEN os_arch = 'X64' AND sql_arch = 'X64' THEN 2
                 WHEN os_arch = 'IA64' AND sql_arch = 'IA64' THEN 4 END::DECIMAL(4,2) AS stack_mb
  FROM v
),
r AS (
  SELECT s.instance_id, s.snapshot_ts, c.max_server_memory_mb_value AS current_mb,
         trunc((total_physical_memory_kb // 1024 - max_workers_count * stack_mb) * 0.75)::BIGINT AS recommended_mb
  FROM s JOIN cfg c USING (instance_id, snapshot_ts)
)
SELECT instance_id, snapshot_ts, current_mb, trunc(recommended_mb * 0.8)::BIGINT AS low_mb, recommended_mb
FROM r
WHERE current_mb < trunc(recommended_mb * 0.8) OR current_mb > recommended_mb
