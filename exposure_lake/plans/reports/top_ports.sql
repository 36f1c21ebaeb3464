-- top_ports
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS affected_assets, CASE WHEN count(protocol) > 0 THEN string_agg(DISTINCT protocol, ', ' ORDER BY protocol) END AS protocols, CASE WHEN count(transport) > 0 THEN string_agg(DISTINCT transport, ', ' ORDER BY transport) END AS transports,
  avg(severity) AS avg_severity, max(severity) AS max_severity,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count, count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count,
  count(DISTINCT service_name) AS unique_services, CASE WHEN count(service_name) > 0 THEN string_agg(DISTINCT service_name, ', ' ORDER BY service_name) END AS service_names
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND dst_port IS NOT NULL
GROUP BY dst_port ORDER BY exposure_count DESC, total_risk_score DESC NULLS LAST, dst_port LIMIT 20
