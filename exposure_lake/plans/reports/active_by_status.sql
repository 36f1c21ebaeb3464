-- active_by_status
SELECT status, count(DISTINCT exposure_id) AS active_exposure_count,
  count(DISTINCT office_id) AS offices_affected, count(DISTINCT asset_id) AS assets_affected,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY
GROUP BY status ORDER BY active_exposure_count DESC, status
