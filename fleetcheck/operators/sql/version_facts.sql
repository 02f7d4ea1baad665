SELECT DISTINCT instance_id, snapshot_ts,
  CASE WHEN contains(version_banner, '<X86>') THEN 'X86' WHEN contains(version_banner, '<X64>') THEN 'X64'
       WHEN contains(version_banner, '<IA64>') THEN 'IA64' END AS os_arch,
  CASE WHEN contains(version_banner, '(X86)') THEN 'X86' WHEN contains(version_banner, '(X64)') THEN 'X64'
       WHEN contains(version_banner, '(IA64)') THEN 'IA64' END AS sql_arch,
  TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major,
  TRY_CAST(split_part(product_version, '.', 1) || '.' || split_part(product_version, '.', 2) AS DECIMAL(3,1)) AS major_minor,
  trim(replace(CASE WHEN strpos(version_banner, ' (') > 0
                    THEN substr(version_banner, 1, strpos(version_banner, ' (') - 1)
                    ELSE version_banner END, 'Microsoft ', '')) AS product_name
FROM instances
