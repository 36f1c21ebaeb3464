-- service_detail
SELECT service_name, service_product, service_version, dst_port, protocol, asset_id,
  asset_hostname, asset_ip, exposure_class, severity, risk_score, service_auth, service_tls, first_seen, last_seen
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND service_name IS NOT NULL
ORDER BY severity DESC, risk_score DESC NULLS LAST
