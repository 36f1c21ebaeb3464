-- top_unknown_ports
SELECT dst_port, count(*) AS port_count FROM exposures_current
WHERE exposure_class = 'unknown_service_exposed' AND dst_port IS NOT NULL
GROUP BY dst_port ORDER BY port_count DESC, dst_port LIMIT 10
