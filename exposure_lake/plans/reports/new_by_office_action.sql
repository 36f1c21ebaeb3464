-- new_by_office_action
SELECT office_id, event_action, count(*) AS exposure_count,
  count(DISTINCT exposure_id) AS unique_exposures, min("timestamp") AS first_occurrence,
  max("timestamp") AS last_occurrence
FROM exposure_events
WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 30 DAY
GROUP BY office_id, event_action ORDER BY exposure_count DESC, office_id
