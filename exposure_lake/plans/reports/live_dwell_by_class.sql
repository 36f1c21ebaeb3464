-- live_dwell_by_class
SELECT exposure_class, count(*) AS exposure_count, avg((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS avg_dwell_days,
  median((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0) AS median_dwell_days, min((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS min_dwell_days,
  max((epoch_us(last_seen) - epoch_us(first_seen))) / 86400000000.0 AS max_dwell_days, avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current WHERE status IN ('open','observed') AND :office_filter AND first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
GROUP BY exposure_class ORDER BY avg_dwell_days DESC, exposure_class
