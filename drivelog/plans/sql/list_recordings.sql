-- Recordings of the frame store.
SELECT DISTINCT record_name FROM frames
