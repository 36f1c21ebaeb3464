-- asset_risk_profile
SELECT asset_id, asset_hostname, asset_ip, asset_os, office_id, office_name,
  count(DISTINCT exposure_id) AS total_exposures,
  count(DISTINCT CASE WHEN status IN ('open','observed') THEN exposure_id END) AS active_exposures,
  count(DISTINCT exposure_class) AS exposure_class_count, max(severity) AS max_severity,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score
FROM exposures_current
GROUP BY ALL
ORDER BY active_exposures DESC, total_risk_score DESC NULLS LAST, asset_id, asset_hostname, asset_ip, asset_os,
  office_id, office_name LIMIT 50
