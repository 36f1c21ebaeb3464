-- office_daily_trend
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS new_exposures,
  count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT asset_id) AS affected_assets,
  avg(severity) AS avg_severity, sum(risk_score) AS daily_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count, count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count
FROM exposure_events WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 90 DAY AND :office_filter
GROUP BY 1 ORDER BY date DESC
