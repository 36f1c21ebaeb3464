-- machines_by_count
SELECT asset_id, asset_hostname, asset_ip, asset_os,
  count(DISTINCT exposure_id) AS active_exposures, CASE WHEN count(exposure_class) > 0 THEN string_agg(DISTINCT exposure_class, ', ' ORDER BY exposure_class) END AS exposure_classes,
  sum(risk_score) AS total_risk_score, max(severity) AS max_severity, avg(severity) AS avg_severity, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY ALL ORDER BY active_exposures DESC, asset_id, asset_hostname, asset_ip, asset_os LIMIT 20
