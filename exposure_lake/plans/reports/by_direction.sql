-- by_direction
SELECT network_direction, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY network_direction ORDER BY total_risk_score DESC NULLS LAST, network_direction
