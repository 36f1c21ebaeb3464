-- service_summary
SELECT service_name, service_product, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS assets_running_service, count(DISTINCT dst_port) AS ports_used,
  count(DISTINCT service_version) AS version_count, CASE WHEN count(service_version) > 0 THEN string_agg(DISTINCT service_version, ', ' ORDER BY service_version) END AS versions,
  avg(severity) AS avg_severity, max(severity) AS max_severity, sum(risk_score) AS total_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND service_name IS NOT NULL
GROUP BY service_name, service_product
ORDER BY total_risk_score DESC NULLS LAST, exposure_count DESC, service_name, service_product
