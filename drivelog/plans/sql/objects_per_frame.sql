-- Elements, complete elements and distinct complete objects per current frame.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, frame_pos,
       coalesce(len(object), 0)::BIGINT AS detections,
       coalesce(len(list_filter(object, lambda d: d.id IS NOT NULL AND d.type IS NOT NULL AND d.timestampSec IS NOT NULL AND NOT isnan(d.timestampSec))), 0)::BIGINT AS complete,
       coalesce(len(list_distinct(list_transform(list_filter(object, lambda d: d.id IS NOT NULL AND d.type IS NOT NULL AND d.timestampSec IS NOT NULL AND NOT isnan(d.timestampSec)), lambda d: {'id': d.id, 'type': d.type}))), 0)::BIGINT AS distinct_objects
FROM cur
