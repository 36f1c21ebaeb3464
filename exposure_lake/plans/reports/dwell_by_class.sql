-- dwell_by_class
SELECT exposure_class, count(*) AS exposure_count,
  avg((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS avg_dwell_hours, avg((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS avg_dwell_days,
  median((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0) AS median_dwell_hours,
  min((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS min_dwell_hours, max((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS max_dwell_hours
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY exposure_class ORDER BY avg_dwell_hours DESC, exposure_class
