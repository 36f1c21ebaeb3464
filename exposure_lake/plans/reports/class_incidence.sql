-- class_incidence
SELECT exposure_class, count(*) AS new_exposure_count,
  count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT office_id) AS offices_affected,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 30 DAY
GROUP BY exposure_class ORDER BY new_exposure_count DESC, exposure_class
