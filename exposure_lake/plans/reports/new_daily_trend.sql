-- new_daily_trend
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS detection_date, office_id,
  count(*) AS new_exposures, count(DISTINCT exposure_id) AS unique_exposures,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 90 DAY
GROUP BY 1, 2 ORDER BY detection_date DESC, office_id
