-- dwell_detail
SELECT exposure_id, exposure_class, status, office_id, office_name, asset_id, asset_hostname,
  first_seen, last_seen, severity, risk_score,
  (epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0 AS dwell_time_hours, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS dwell_time_days,
  (epoch_us(:as_of) - epoch_us(first_seen)) / 86400000000.0 AS age_days
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
ORDER BY (epoch_us(last_seen) - epoch_us(first_seen)) DESC, office_id, exposure_id LIMIT 100
