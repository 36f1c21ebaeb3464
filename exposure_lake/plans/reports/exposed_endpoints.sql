-- exposed_endpoints
SELECT asset_id, asset_hostname, asset_ip, asset_os, asset_managed, office_id, office_name,
  count(DISTINCT exposure_id) AS exposure_count, max(severity) AS max_severity,
  sum(risk_score) AS total_risk_score, min(first_seen) AS first_exposure_seen,
  max(last_seen) AS last_exposure_seen
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY
GROUP BY ALL ORDER BY total_risk_score DESC NULLS LAST, asset_id, asset_hostname, asset_ip, asset_os,
  asset_managed, office_id, office_name
