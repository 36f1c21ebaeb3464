-- risk_time_matrix
SELECT office_id, office_name, exposure_class,
  CASE WHEN severity >= 90 THEN 'Critical' WHEN severity >= 70 THEN 'High'
    WHEN severity >= 40 THEN 'Medium' ELSE 'Low' END AS severity_band,
  count(*) AS exposure_count, CAST(sum((epoch_us(last_seen) - epoch_us(first_seen))) AS DOUBLE) / 3600000000.0 AS total_exposure_hours,
  avg((epoch_us(last_seen) - epoch_us(first_seen))) / 3600000000.0 AS avg_exposure_hours,
  sum((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0 * coalesce(risk_score, severity)) AS risk_weighted_exposure_hours
FROM exposures_current WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY 1, 2, 3, 4
ORDER BY risk_weighted_exposure_hours DESC NULLS LAST, office_id, office_name, exposure_class, severity_band
LIMIT 50
