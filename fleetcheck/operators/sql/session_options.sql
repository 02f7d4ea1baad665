WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances),
conn AS (
  SELECT instance_id, snapshot_ts,
    list_max(list_transform(list_filter(connections, lambda c: coalesce(c.is_collector, false)), lambda c: c.net_transport)) AS net_transport,
    list_max(list_transform(list_filter(connections, lambda c: coalesce(c.is_collector, false)), lambda c: c.protocol_type)) AS protocol_type
  FROM i
)
SELECT d.instance_id, d.snapshot_ts, d.database_id,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ANSI_NULLS'), lambda o: o.value)) AS ansi_nulls,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ANSI_PADDING'), lambda o: o.value)) AS ansi_padding,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ANSI_WARNINGS'), lambda o: o.value)) AS ansi_warnings,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ARITHABORT'), lambda o: o.value)) AS arithabort,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'CONCAT_NULL_YIELDS_NULL'), lambda o: o.value)) AS concat_null_yields_null,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'QUOTED_IDENTIFIER'), lambda o: o.value)) AS quoted_identifier,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ANSI_NULL_DFLT_ON'), lambda o: o.value)) AS ansi_null_dflt_on,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'DATEFORMAT'), lambda o: o.value)) AS dateformat,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'DATEFIRST'), lambda o: o.value)) AS datefirst,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'LANGUAGE'), lambda o: o.value)) AS language,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'ISOLATION LEVEL'), lambda o: o.value)) AS isolation_level,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'LOCK_TIMEOUT'), lambda o: o.value)) AS lock_timeout,
  list_max(list_transform(list_filter(d.user_options, lambda o: upper(o.set_option) = 'TEXTSIZE'), lambda o: o.value)) AS textsize,
  c.net_transport, c.protocol_type
FROM database_catalog d
LEFT JOIN conn c ON c.instance_id = d.instance_id AND c.snapshot_ts = d.snapshot_ts
WHERE d.database_id <> 3 AND d.state = 0
