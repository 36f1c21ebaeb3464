-- class_distribution
WITH n AS (SELECT exposure_class, count(*) AS new_exposures,
        count(DISTINCT exposure_id) AS new_unique_exposures, avg(severity) AS avg_severity_new
      FROM exposure_events
      WHERE event_action = 'exposure_opened' AND "timestamp" >= :as_of - INTERVAL 30 DAY
      GROUP BY exposure_class),
a AS (SELECT exposure_class, count(DISTINCT exposure_id) AS active_exposures, avg(severity) AS avg_severity_active
      FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY GROUP BY exposure_class)
SELECT coalesce(n.exposure_class, a.exposure_class) AS exposure_class,
  coalesce(new_exposures, 0) AS new_exposures, coalesce(new_unique_exposures, 0) AS new_unique_exposures,
  coalesce(active_exposures, 0) AS active_exposures, avg_severity_new, avg_severity_active,
  coalesce(new_exposures, 0) + coalesce(active_exposures, 0) AS total_count
FROM n FULL OUTER JOIN a ON n.exposure_class = a.exposure_class
ORDER BY total_count DESC, exposure_class
