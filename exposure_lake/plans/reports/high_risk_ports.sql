-- high_risk_ports
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS affected_assets, CASE WHEN count(service_name) > 0 THEN string_agg(DISTINCT service_name, ', ' ORDER BY service_name) END AS services,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, count(*) FILTER (WHERE severity >= 90) AS critical_count, count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND dst_port IS NOT NULL AND severity >= 70
GROUP BY dst_port ORDER BY total_risk_score DESC NULLS LAST, critical_count DESC, dst_port LIMIT 20
