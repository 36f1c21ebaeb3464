-- top_offices_by_incidence
SELECT office_id, count(*) AS new_exposure_count,
  count(DISTINCT exposure_id) AS unique_exposures, CAST(sum(severity) AS BIGINT) AS total_severity,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
  count(*) FILTER (WHERE severity >= 90) AS critical_count,
  count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count,
  count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count
FROM exposure_events
WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 30 DAY
GROUP BY office_id ORDER BY total_risk_score DESC NULLS LAST, office_id LIMIT 20
