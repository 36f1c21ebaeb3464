-- office_kri_by_month: look at the whole history once for each month's end
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min("timestamp")), date_trunc('month', max("timestamp")), INTERVAL 1 MONTH)) AS month
  FROM exposure_events
), before AS (
  SELECT month, month + INTERVAL 1 MONTH - INTERVAL 30 DAY AS since, e.*
  FROM months JOIN exposure_events e ON e."timestamp" < month + INTERVAL 1 MONTH
), states AS (
  SELECT month, office_id, exposure_id, max("timestamp") >= any_value(since) AS recent,
    arg_max(exposure_status, ("timestamp", arrival_seq)) AS status,
    arg_max(severity, ("timestamp", arrival_seq)) AS severity,
    arg_max(asset_id, ("timestamp", arrival_seq)) AS asset_id,
    arg_max(risk_score, ("timestamp", arrival_seq)) FILTER (WHERE risk_score IS NOT NULL) AS risk
  FROM before GROUP BY ALL
), active AS (
  SELECT month, office_id, count(*) AS exposures, count(DISTINCT asset_id) AS assets, count(*) FILTER (WHERE severity >= 90) AS critical, sum(risk) AS risk
  FROM states WHERE recent AND status IN ('open', 'observed') GROUP BY ALL
), scanned AS (
  SELECT month, office_id, count(DISTINCT asset_id) AS assets FROM before WHERE "timestamp" >= since GROUP BY ALL
)
SELECT CAST(s.month AS DATE) AS month, s.office_id, coalesce(a.exposures, 0) AS active_exposures, coalesce(a.assets, 0) AS exposed_assets,
  s.assets AS scanned_assets, round(CAST(100 * coalesce(a.assets, 0) AS DECIMAL(38, 10)) / s.assets, 2) AS exposure_rate_pct,
  coalesce(a.critical, 0) AS critical_exposures, a.risk AS total_risk_score
FROM scanned s LEFT JOIN active a ON s.month = a.month AND s.office_id = a.office_id
