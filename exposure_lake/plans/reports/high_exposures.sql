-- high_exposures
SELECT exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port, protocol,
  service_name, severity, risk_score, first_seen, last_seen, (epoch_us(:as_of) - epoch_us(first_seen)) / 86400000000.0 AS age_days
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter AND severity BETWEEN 70 AND 89
ORDER BY severity DESC, risk_score DESC NULLS LAST, age_days DESC
