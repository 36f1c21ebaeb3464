-- hours_by_class
SELECT exposure_class, count(*) AS exposure_count, CAST(sum((epoch_us(last_seen) - epoch_us(first_seen))) AS DOUBLE) / 3600000000.0 AS total_exposure_hours,
  CAST(sum((epoch_us(last_seen) - epoch_us(first_seen))) AS DOUBLE) / 86400000000.0 AS total_exposure_days, avg((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS avg_exposure_hours
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY exposure_class ORDER BY total_exposure_hours DESC, exposure_class
