-- services_without_auth
SELECT service_name, service_product, dst_port, count(DISTINCT asset_id) AS exposed_assets, count(DISTINCT exposure_id) AS exposure_count,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND service_auth = 'not_required'
GROUP BY service_name, service_product, dst_port
ORDER BY total_risk_score DESC NULLS LAST, service_name, service_product, dst_port
