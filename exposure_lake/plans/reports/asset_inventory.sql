-- asset_inventory
WITH inv AS (SELECT DISTINCT asset_id, asset_hostname, asset_ip, asset_os, asset_managed
      FROM exposure_events WHERE "timestamp" >= :as_of - INTERVAL 30 DAY AND :office_filter),
t AS (SELECT asset_id, count(DISTINCT exposure_id) AS n, sum(risk_score) AS r, max(severity) AS m
      FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter GROUP BY asset_id)
SELECT inv.asset_id, asset_hostname, asset_ip, asset_os, asset_managed,
  CASE WHEN t.asset_id IS NOT NULL THEN 'Exposed' ELSE 'Clean' END AS status,
  coalesce(n, 0) AS exposure_count, coalesce(r, 0.0) AS total_risk_score, coalesce(m, 0) AS max_severity
FROM inv LEFT JOIN t ON inv.asset_id = t.asset_id
ORDER BY r DESC NULLS LAST, n DESC NULLS LAST, inv.asset_id, asset_hostname, asset_ip, asset_os, asset_managed
