-- Vehicle encounters and count of record_0's latest stored document.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_name ORDER BY stored_at DESC, summary_id DESC) AS rn FROM stored_summaries) WHERE rn = 1)
SELECT record_name, 'vehicle' AS kind, vehicle_time AS encounters, vehicle_count AS encounter_count
FROM latest WHERE record_name = 'record_0'
