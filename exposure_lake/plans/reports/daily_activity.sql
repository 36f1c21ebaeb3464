-- daily_activity
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, event_action, count(*) AS event_count,
  count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT asset_id) AS affected_assets,
  avg(severity) AS avg_severity
FROM exposure_events
WHERE "timestamp" >= :as_of - INTERVAL 30 DAY AND :office_filter
  AND event_action IN ('exposure_opened', 'exposure_resolved', 'exposure_suppressed')
GROUP BY 1, 2 ORDER BY date DESC, event_action
