-- office_class_incidence
SELECT exposure_class, count(*) AS new_exposure_count,
  count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT asset_id) AS assets_affected,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposure_events WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY exposure_class ORDER BY total_risk_score DESC NULLS LAST, new_exposure_count DESC, exposure_class
