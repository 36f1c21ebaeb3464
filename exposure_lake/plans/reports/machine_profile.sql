-- machine_profile
SELECT exposure_id, exposure_class, status, severity, risk_score, dst_ip, dst_port, protocol,
  service_name, service_product, service_version, first_seen, last_seen, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS dwell_time_days
FROM exposures_current WHERE status IN ('open','observed') AND :office_filter AND asset_id = :asset_id
ORDER BY severity DESC, risk_score DESC NULLS LAST
