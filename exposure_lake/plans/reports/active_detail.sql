-- active_detail
SELECT exposure_id, exposure_class, status, first_seen, last_seen, severity, risk_score,
  office_id, asset_id, asset_hostname, dst_ip, dst_port, protocol
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY
ORDER BY last_seen DESC NULLS LAST, severity DESC NULLS LAST, office_id, exposure_id LIMIT 100
