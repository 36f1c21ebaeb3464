-- rebuild_current_from_history: replay history in arrival order into an empty state
SELECT office_id, exposure_id,
  arg_max(exposure_class, arrival_seq) FILTER (WHERE exposure_class IS NOT NULL) AS exposure_class,
  arg_max(asset_id, arrival_seq) FILTER (WHERE asset_id IS NOT NULL) AS asset_id,
  arg_max(exposure_status, arrival_seq) AS status,
  arg_max(severity, arrival_seq) AS severity,
  arg_max(risk_score, arrival_seq) FILTER (WHERE risk_score IS NOT NULL) AS risk_score,
  arg_max(confidence, arrival_seq) FILTER (WHERE confidence IS NOT NULL) AS confidence,
  arg_min("timestamp", arrival_seq) AS first_seen,
  arg_max("timestamp", arrival_seq) AS last_seen,
  arg_max(event_action, arrival_seq) AS event_action,
  arg_max(event_kind, arrival_seq) AS event_kind,
  arg_max(dst_ip, arrival_seq) FILTER (WHERE dst_ip IS NOT NULL) AS dst_ip,
  arg_max(dst_port, arrival_seq) FILTER (WHERE dst_port IS NOT NULL) AS dst_port,
  arg_max(protocol, arrival_seq) FILTER (WHERE protocol IS NOT NULL) AS protocol,
  arg_max(transport, arrival_seq) FILTER (WHERE transport IS NOT NULL) AS transport,
  arg_max(network_direction, arrival_seq) FILTER (WHERE network_direction IS NOT NULL) AS network_direction,
  arg_max(service_json, arrival_seq) FILTER (WHERE service_json IS NOT NULL) AS service_json,
  arg_max(asset_hostname, arrival_seq) FILTER (WHERE asset_hostname IS NOT NULL) AS asset_hostname,
  count(*) AS observations,
  arg_min(created_at, arrival_seq) AS created_at,
  CASE WHEN count(*) > 1 THEN arg_max(created_at, arrival_seq) END AS updated_at
FROM exposure_events
GROUP BY office_id, exposure_id
ORDER BY office_id, exposure_id
