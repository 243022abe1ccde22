-- Rows of each recording's latest load.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT doc_id, record_name, source_file, frame_pos, sequenceNum, autoDrivingCar, trafficSignal, object, loaded_at FROM cur
