-- port_detail
SELECT dst_port, protocol, asset_id, asset_hostname, asset_ip, exposure_class, service_name,
  service_product, service_version, severity, risk_score, first_seen, last_seen
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND dst_port IS NOT NULL
ORDER BY dst_port, severity DESC
