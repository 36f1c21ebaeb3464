-- endpoint_rate_by_office
WITH a AS (SELECT office_id, count(DISTINCT asset_id) AS exposed_count
      FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY GROUP BY office_id),
s AS (SELECT office_id, count(DISTINCT asset_id) AS scanned_count FROM exposure_events
      WHERE "timestamp" >= :as_of - INTERVAL 30 DAY GROUP BY office_id)
SELECT a.office_id, exposed_count, scanned_count,
  CAST(round(100.0 * exposed_count / NULLIF(scanned_count, 0), 2) AS DOUBLE) AS exposure_rate_pct
FROM a JOIN s ON a.office_id = s.office_id
ORDER BY exposure_rate_pct DESC NULLS LAST, a.office_id
