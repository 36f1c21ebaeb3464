-- new_by_office
SELECT office_id, count(*) AS new_exposure_count
FROM exposure_events WHERE event_action = 'exposure_opened'
GROUP BY office_id ORDER BY new_exposure_count DESC, office_id
