-- oldest_unresolved
SELECT exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port, service_name,
  severity, risk_score, first_seen, last_seen, (epoch_us(:as_of) - epoch_us(first_seen)) / 86400000000.0 AS age_days, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS dwell_time_days
FROM exposures_current WHERE status IN ('open','observed') AND :office_filter AND severity >= 70
ORDER BY first_seen, office_id, exposure_id LIMIT 50
