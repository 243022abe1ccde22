-- Recordings with a stored summary.
SELECT DISTINCT record_name FROM stored_summaries
