-- office_class_prevalence
SELECT exposure_class, count(DISTINCT exposure_id) AS active_exposure_count,
  count(DISTINCT asset_id) AS assets_affected, avg(severity) AS avg_severity, max(severity) AS max_severity,
  sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count, count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY exposure_class ORDER BY total_risk_score DESC NULLS LAST, active_exposure_count DESC, exposure_class
