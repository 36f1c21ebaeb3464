-- office_weekly_trend
SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start,
  count(*) AS new_exposures, count(DISTINCT exposure_id) AS unique_exposures,
  count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
  sum(risk_score) AS weekly_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposure_events WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 180 DAY AND :office_filter
GROUP BY 1 ORDER BY week_start DESC
