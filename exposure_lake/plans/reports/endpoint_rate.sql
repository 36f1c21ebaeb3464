-- endpoint_rate
WITH a AS (SELECT count(DISTINCT asset_id) AS exposed_count FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY),
s AS (SELECT count(DISTINCT asset_id) AS scanned_count FROM exposure_events
      WHERE "timestamp" >= :as_of - INTERVAL 30 DAY)
SELECT exposed_count, scanned_count,
  CAST(round(100.0 * exposed_count / NULLIF(scanned_count, 0), 2) AS DOUBLE) AS exposure_rate_pct
FROM a, s
