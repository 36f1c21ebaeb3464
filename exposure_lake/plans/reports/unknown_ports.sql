-- unknown_ports
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
  sum(risk_score) AS total_risk_score, CASE WHEN count(service_name) > 0 THEN string_agg(DISTINCT service_name, ', ' ORDER BY service_name) END AS detected_services
FROM exposures_current
WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND dst_port IS NOT NULL AND exposure_class = 'unknown_service_exposed'
GROUP BY dst_port ORDER BY exposure_count DESC, total_risk_score DESC NULLS LAST, dst_port
