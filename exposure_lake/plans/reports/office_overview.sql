-- office_overview
SELECT office_id, office_name, office_region,
  count(DISTINCT exposure_id) AS total_active_exposures, count(DISTINCT asset_id) AS exposed_assets, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count, count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count, count(*) FILTER (WHERE severity < 40) AS low_count,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
  avg(severity) AS avg_severity, max(severity) AS max_severity
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY office_id, office_name, office_region ORDER BY office_id, office_name, office_region
