-- Per load minute: history rows, offices and quarantined files; per office and
-- class: distinct live exposures.
WITH batches AS (
    SELECT date_trunc('minute', created_at) AS batch_start, count(*) AS events,
           count(DISTINCT office_id) AS offices
    FROM exposure_events GROUP BY 1
), rejected AS (
    SELECT date_trunc('minute', quarantined_at) AS batch_start, count(*) AS rejected
    FROM quarantined_files GROUP BY 1
)
SELECT 'batch' AS kind, b.batch_start, b.events, b.offices, coalesce(r.rejected, 0) AS rejected,
       CAST(NULL AS VARCHAR) AS office_id, CAST(NULL AS VARCHAR) AS exposure_class,
       CAST(NULL AS BIGINT) AS open_exposures
FROM batches b LEFT JOIN rejected r ON r.batch_start = b.batch_start
UNION ALL
SELECT 'open', NULL, NULL, NULL, NULL, office_id, exposure_class, count(DISTINCT exposure_id)
FROM exposures_current WHERE status IN ('open', 'observed')
GROUP BY office_id, exposure_class
