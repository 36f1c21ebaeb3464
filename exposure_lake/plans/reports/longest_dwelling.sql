-- longest_dwelling
SELECT exposure_id, exposure_class, asset_id, asset_hostname, dst_port, severity, risk_score,
  first_seen, last_seen, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS dwell_time_days, (epoch_us(:as_of) - epoch_us(first_seen)) / 86400000000.0 AS age_days
FROM exposures_current WHERE status IN ('open','observed') AND :office_filter AND first_seen IS NOT NULL AND last_seen IS NOT NULL
ORDER BY (epoch_us(last_seen) - epoch_us(first_seen)) DESC, office_id, exposure_id LIMIT 50
