-- recently_discovered
SELECT exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port, protocol,
  service_name, severity, risk_score, first_seen, last_seen
FROM exposures_current WHERE status IN ('open','observed') AND :office_filter AND first_seen >= :as_of - INTERVAL 7 DAY
ORDER BY first_seen DESC, severity DESC
