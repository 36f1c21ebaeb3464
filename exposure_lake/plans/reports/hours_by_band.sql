-- hours_by_band
SELECT CASE WHEN severity >= 90 THEN 'Critical (90-100)' WHEN severity >= 70 THEN 'High (70-89)'
    WHEN severity >= 40 THEN 'Medium (40-69)' ELSE 'Low (0-39)' END AS severity_band, count(*) AS exposure_count, CAST(sum((epoch_us(last_seen) - epoch_us(first_seen))) AS DOUBLE) / 3600000000.0 AS total_exposure_hours,
  CAST(sum((epoch_us(last_seen) - epoch_us(first_seen))) AS DOUBLE) / 86400000000.0 AS total_exposure_days, avg((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS avg_exposure_hours
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY 1 ORDER BY total_exposure_hours DESC, severity_band
