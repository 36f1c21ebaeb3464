-- top_risky_offices
SELECT office_id, office_name, office_region,
  count(DISTINCT exposure_id) AS active_exposures, count(DISTINCT asset_id) AS affected_assets,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
  CAST(sum(severity) AS BIGINT) AS total_severity, avg(severity) AS avg_severity,
  count(*) FILTER (WHERE severity >= 90) AS critical_count,
  count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count,
  count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count,
  count(*) FILTER (WHERE severity < 40) AS low_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY
GROUP BY office_id, office_name, office_region
ORDER BY total_risk_score DESC NULLS LAST, office_id, office_name, office_region LIMIT 20
