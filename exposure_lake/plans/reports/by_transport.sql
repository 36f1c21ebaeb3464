-- by_transport
SELECT transport, protocol, count(DISTINCT exposure_id) AS exposure_count,
  count(DISTINCT asset_id) AS affected_assets, count(DISTINCT dst_port) AS unique_ports,
  avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current WHERE status IN ('open','observed') AND last_seen >= :as_of - INTERVAL 30 DAY AND :office_filter
GROUP BY transport, protocol ORDER BY total_risk_score DESC NULLS LAST, exposure_count DESC, transport, protocol
