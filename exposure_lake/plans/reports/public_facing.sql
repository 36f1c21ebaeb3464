-- public_facing
SELECT exposure_id, exposure_class, asset_id, asset_hostname, dst_ip, dst_port, protocol,
  network_direction, service_name, severity, risk_score, first_seen, last_seen
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND network_direction IN ('inbound', 'unknown')
ORDER BY severity DESC, risk_score DESC NULLS LAST
