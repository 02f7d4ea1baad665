WITH i AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM instances),
f AS (
  SELECT *, list_sort(list_transform(list_filter(trace_flags, lambda t: t.status = 1),
                                     lambda t: {'f': t.trace_flag, 'g': t.is_global})) AS flags_on
  FROM i
  WHERE engine_edition IN (1, 2, 3, 4)
)
SELECT instance_id, snapshot_ts, is_clustered, is_hadr_enabled, is_integrated_security_only,
  filestream_level, is_xtp_supported, is_fulltext_installed, is_polybase_installed,
  is_advanced_analytics_installed, clr_version,
  CASE WHEN len(flags_on) > 0 THEN
    array_to_string(list_transform(flags_on, lambda x: x.f::VARCHAR || CASE WHEN coalesce(x.g, false) THEN '-Global' ELSE '-Session' END), ', ')
  END AS trace_flags_on
FROM f
