-- class_weekly_trend
SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start,
  exposure_class, count(*) AS new_exposures, avg(severity) AS avg_severity, sum(risk_score) AS weekly_risk_score
FROM exposure_events WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 90 DAY AND :office_filter
GROUP BY 1, 2 ORDER BY week_start DESC, weekly_risk_score DESC NULLS LAST, exposure_class
