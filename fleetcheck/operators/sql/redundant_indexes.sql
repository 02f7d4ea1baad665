WITH indexes AS (
  SELECT instance_id, snapshot_ts, database_id, object_id, index_id, arg_min(index_name, partition_number) AS index_name,
         arg_min(index_type, partition_number) AS index_type, arg_min(is_disabled, partition_number) AS is_disabled,
         arg_min(key_column_ids, partition_number) AS keys, sum(page_count)::BIGINT AS page_count
  FROM index_partitions GROUP BY ALL
),
compared AS (SELECT * FROM indexes WHERE NOT is_disabled AND index_type IN (1, 2) AND len(keys) > 0)
SELECT i.instance_id, i.snapshot_ts, i.database_id, i.object_id, i.index_id, any_value(i.index_name) AS index_name,
       arg_min(o.index_id, (-len(o.keys), o.index_id)) AS covered_by, any_value(i.page_count) AS page_count
FROM compared i JOIN compared o USING (instance_id, snapshot_ts, database_id, object_id)
WHERE i.index_type = 2 AND o.index_id <> i.index_id AND o.keys[:len(i.keys)] = i.keys
  AND (len(o.keys) > len(i.keys) OR o.index_id < i.index_id)
GROUP BY ALL
