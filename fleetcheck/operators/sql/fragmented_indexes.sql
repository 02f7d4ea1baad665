WITH idx AS (
  SELECT instance_id, snapshot_ts, database_id, object_id, index_id, count(*) AS parts,
         any_value(index_name) AS index_name, any_value(page_count) AS page_count,
         any_value(avg_fragmentation_in_percent) AS frag
  FROM index_partitions WHERE index_id > 0 AND is_disabled = false GROUP BY ALL
)
SELECT i.instance_id, i.snapshot_ts, i.database_id, i.object_id, i.index_id, i.index_name, i.page_count,
       i.frag AS avg_fragmentation_in_percent
FROM idx i JOIN database_catalog d USING (instance_id, snapshot_ts, database_id)
WHERE i.parts = 1 AND i.page_count > 1000 AND i.frag > 70
  AND d.database_id <> 3 AND d.source_database_id IS NULL AND d.database_id NOT IN (2, 3) AND d.state = 0
