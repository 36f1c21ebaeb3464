-- recently_resolved
SELECT exposure_id, exposure_class, asset_id, asset_hostname, dst_port, severity,
  first_seen, last_seen, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS time_to_remediation_days
FROM exposures_current
WHERE status IN ('resolved','suppressed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
ORDER BY last_seen DESC
