-- Complete detections with their group's extent.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), det AS (SELECT c.record_name, c.frame_pos, c.sequenceNum AS frameID, u.elem_pos::INTEGER AS elem_pos, u.d.id AS id, u.d.type AS type, u.d.timestampSec AS timestampSec, c.autoDrivingCar.timestampSec AS frame_ts FROM cur c, LATERAL (SELECT unnest(c.object) AS d, generate_subscripts(c.object, 1) - 1 AS elem_pos) u), ok AS (SELECT * FROM det WHERE frameID IS NOT NULL AND id IS NOT NULL AND type IS NOT NULL AND timestampSec IS NOT NULL AND NOT isnan(timestampSec)), ext AS (SELECT record_name, id, type, min(frameID) AS start_frame, max(frameID) AS end_frame, min(timestampSec) AS start_ts, max(timestampSec) AS end_ts, count(*) AS detections FROM ok GROUP BY record_name, id, type)
SELECT ok.record_name, ok.frame_pos, ok.elem_pos, ok.frameID, ok.id, ok.type, ok.timestampSec,
       ext.start_frame, ext.end_frame, ext.start_ts, ext.end_ts
FROM ok JOIN ext ON ok.record_name = ext.record_name AND ok.id = ext.id AND ok.type = ext.type
