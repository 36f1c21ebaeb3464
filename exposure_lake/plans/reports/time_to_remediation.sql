-- time_to_remediation
SELECT exposure_id, exposure_class, office_id, office_name, first_seen, last_seen, severity,
  (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS time_to_remediation_days
FROM exposures_current WHERE status IN ('resolved','suppressed') AND first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
ORDER BY (epoch_us(last_seen) - epoch_us(first_seen)) DESC, office_id, exposure_id LIMIT 100
