-- The latest stored document of record_0.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_name ORDER BY stored_at DESC, summary_id DESC) AS rn FROM stored_summaries) WHERE rn = 1)
SELECT * FROM latest WHERE record_name = 'record_0'
