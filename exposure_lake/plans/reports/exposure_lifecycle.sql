-- exposure_lifecycle
WITH g AS (
  SELECT exposure_id, office_id, exposure_class,
    min(CASE WHEN event_action = 'exposure_opened' THEN "timestamp" END) AS opened_at,
    max(CASE WHEN event_action = 'exposure_resolved' THEN "timestamp" END) AS r,
    max(CASE WHEN event_action = 'exposure_suppressed' THEN "timestamp" END) AS s
  FROM exposure_events
  WHERE event_action IN ('exposure_opened', 'exposure_resolved', 'exposure_suppressed')
  GROUP BY exposure_id, office_id, exposure_class)
SELECT exposure_id, office_id, exposure_class, opened_at, coalesce(r, s) AS closed_at,
  CASE WHEN r IS NOT NULL THEN 'resolved' WHEN s IS NOT NULL THEN 'suppressed' ELSE 'still_open' END AS closure_type,
  (epoch_us(coalesce(r, s)) - epoch_us(opened_at)) / 86400000000.0 AS time_to_close_days
FROM g ORDER BY opened_at DESC NULLS LAST, exposure_id, office_id, exposure_class LIMIT 100
