-- Signal value and presence of every current frame.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, frame_pos, trafficSignal.currentSignal AS signal,
       (CASE WHEN trafficSignal.currentSignal IS NOT NULL AND trafficSignal.currentSignal <> 'None' THEN 1 ELSE 0 END)::INTEGER AS indicator
FROM cur
