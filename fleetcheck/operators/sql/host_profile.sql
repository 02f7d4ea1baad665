WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances)
SELECT instance_id, snapshot_ts, coalesce(machine_name, server_name) AS host_name,
  host_distribution AS platform, host_release AS release,
  CASE WHEN contains(version_banner, '<X86>') THEN 'X86' WHEN contains(version_banner, '<X64>') THEN 'X64'
       WHEN contains(version_banner, '<IA64>') THEN 'IA64' END AS os_arch,
  virtual_machine_type_desc AS virtualization, socket_count AS sockets, cores_per_socket,
  cpu_count AS cpus, numa_node_count AS numa_nodes, service_tier, hardware_generation
FROM i
