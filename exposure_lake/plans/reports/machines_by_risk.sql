-- machines_by_risk
SELECT asset_id, asset_hostname, asset_ip, asset_os, asset_managed,
  count(DISTINCT exposure_id) AS total_exposures, count(DISTINCT exposure_id) AS active_exposures,
  count(DISTINCT exposure_class) AS exposure_class_count, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count, count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count,
  max(severity) AS max_severity, avg(severity) AS avg_severity,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
  min(first_seen) AS first_exposure_date, max(last_seen) AS last_exposure_date
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY ALL ORDER BY total_risk_score DESC NULLS LAST, asset_id, asset_hostname, asset_ip, asset_os, asset_managed
LIMIT 20
