-- Object types of current frames with their labels.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), det AS (SELECT c.record_name, c.frame_pos, c.sequenceNum AS frameID, u.elem_pos::INTEGER AS elem_pos, u.d.id AS id, u.d.type AS type, u.d.timestampSec AS timestampSec, c.autoDrivingCar.timestampSec AS frame_ts FROM cur c, LATERAL (SELECT unnest(c.object) AS d, generate_subscripts(c.object, 1) - 1 AS elem_pos) u)
SELECT type, lower(type) AS label, lower(type) || '_count' AS count_column,
       type IN ('PEDESTRIAN', 'VEHICLE', 'BICYCLE') AS reported, count(*)::BIGINT AS detections
FROM det WHERE type IS NOT NULL GROUP BY type
