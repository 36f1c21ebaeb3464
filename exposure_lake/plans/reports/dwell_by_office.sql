-- dwell_by_office
SELECT office_id, office_name, count(*) AS exposure_count,
  avg((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS avg_dwell_days, median((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0) AS median_dwell_days,
  max((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS max_dwell_days
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY office_id, office_name ORDER BY avg_dwell_days DESC, office_id, office_name
