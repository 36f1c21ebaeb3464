-- active_by_office
SELECT office_id, office_name, count(DISTINCT exposure_id) AS active_exposures,
  count(DISTINCT CASE WHEN status = 'open' THEN exposure_id END) AS open_count,
  count(DISTINCT CASE WHEN status = 'observed' THEN exposure_id END) AS observed_count,
  count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
  sum(risk_score) AS total_risk_score
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY
GROUP BY office_id, office_name ORDER BY active_exposures DESC, office_id, office_name
