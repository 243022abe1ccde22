-- Complete detections more than half a second older than their frame.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), det AS (SELECT c.record_name, c.frame_pos, c.sequenceNum AS frameID, u.elem_pos::INTEGER AS elem_pos, u.d.id AS id, u.d.type AS type, u.d.timestampSec AS timestampSec, c.autoDrivingCar.timestampSec AS frame_ts FROM cur c, LATERAL (SELECT unnest(c.object) AS d, generate_subscripts(c.object, 1) - 1 AS elem_pos) u), ok AS (SELECT * FROM det WHERE frameID IS NOT NULL AND id IS NOT NULL AND type IS NOT NULL AND timestampSec IS NOT NULL AND NOT isnan(timestampSec))
SELECT record_name, frame_pos, elem_pos, id, type, frame_ts - timestampSec AS lag_sec
FROM ok WHERE frame_ts IS NOT NULL AND NOT isnan(frame_ts) AND frame_ts - timestampSec > 0.5
