-- asset_coverage
WITH s AS (SELECT DISTINCT asset_id, asset_managed FROM exposure_events
      WHERE "timestamp" >= :as_of - INTERVAL 30 DAY AND :office_filter),
a AS (SELECT DISTINCT asset_id FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter)
SELECT count(DISTINCT s.asset_id) AS total_scanned_assets, count(DISTINCT a.asset_id) AS exposed_assets,
  CAST(round(100.0 * count(DISTINCT a.asset_id) / NULLIF(count(DISTINCT s.asset_id), 0), 2) AS DOUBLE)
    AS exposure_rate_pct,
  count(DISTINCT CASE WHEN s.asset_managed = true THEN s.asset_id END) AS managed_assets,
  count(DISTINCT CASE WHEN s.asset_managed = false THEN s.asset_id END) AS unmanaged_assets
FROM s LEFT JOIN a ON s.asset_id = a.asset_id
