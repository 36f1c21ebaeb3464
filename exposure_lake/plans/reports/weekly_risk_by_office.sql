-- weekly_risk_by_office
SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start, office_id,
  count(*) AS new_exposures, CAST(sum(severity) AS BIGINT) AS total_severity,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 90 DAY
GROUP BY 1, 2 ORDER BY week_start DESC, total_risk_score DESC NULLS LAST, office_id
