-- merge_events_into_current: snapshot first, then history by arrival_seq; :batch_time is the load time
WITH rows AS (
  SELECT office_id, exposure_id, exposure_class, status, severity, risk_score, confidence, first_seen, last_seen,
    event_action, event_kind, asset_id, dst_port, service_json, created_at, updated_at,
    0 AS src, CAST(NULL AS BIGINT) AS seq
  FROM exposures_current
  UNION ALL
  SELECT office_id, exposure_id, exposure_class, exposure_status, severity, risk_score, confidence,
    "timestamp", "timestamp", event_action, event_kind, asset_id, dst_port, service_json, created_at, NULL,
    1, arrival_seq
  FROM exposure_events),
o AS (SELECT *, src * 1000000000000000 + coalesce(seq, -1) + 1 AS ord FROM rows)
SELECT office_id, exposure_id,
  arg_max(exposure_class, ord) FILTER (WHERE exposure_class IS NOT NULL) AS exposure_class,
  arg_max(status, ord) AS status, arg_max(severity, ord) AS severity,
  arg_max(risk_score, ord) FILTER (WHERE risk_score IS NOT NULL) AS risk_score,
  arg_max(confidence, ord) FILTER (WHERE confidence IS NOT NULL) AS confidence,
  arg_min(first_seen, ord) AS first_seen, arg_max(last_seen, ord) AS last_seen,
  arg_max(event_action, ord) AS event_action, arg_max(event_kind, ord) AS event_kind,
  arg_max(asset_id, ord) FILTER (WHERE asset_id IS NOT NULL) AS asset_id,
  arg_max(dst_port, ord) FILTER (WHERE dst_port IS NOT NULL) AS dst_port,
  arg_max(service_json, ord) FILTER (WHERE service_json IS NOT NULL) AS service_json,
  arg_min(created_at, ord) AS created_at,
  CASE WHEN count(*) FILTER (WHERE src = 1) > 0 AND count(*) > 1 THEN :batch_time
       ELSE max(updated_at) FILTER (WHERE src = 0) END AS updated_at
FROM o GROUP BY office_id, exposure_id ORDER BY office_id, exposure_id
