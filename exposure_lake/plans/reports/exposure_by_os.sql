-- exposure_by_os
SELECT asset_os, count(DISTINCT asset_id) AS asset_count,
  count(DISTINCT CASE WHEN status IN ('open','observed') THEN asset_id END) AS exposed_assets,
  count(DISTINCT exposure_id) AS total_exposures, avg(severity) AS avg_severity,
  sum(risk_score) AS total_risk_score
FROM exposures_current WHERE last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY asset_os ORDER BY total_risk_score DESC NULLS LAST, asset_os
