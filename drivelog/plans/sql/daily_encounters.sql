-- Totals per UTC day of each recording's earliest car time.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), det AS (SELECT c.record_name, c.frame_pos, c.sequenceNum AS frameID, u.elem_pos::INTEGER AS elem_pos, u.d.id AS id, u.d.type AS type, u.d.timestampSec AS timestampSec FROM cur c, LATERAL (SELECT unnest(c.object) AS d, generate_subscripts(c.object, 1) - 1 AS elem_pos) u), ok AS (SELECT * FROM det WHERE frameID IS NOT NULL AND id IS NOT NULL AND type IS NOT NULL AND timestampSec IS NOT NULL AND NOT isnan(timestampSec)), ext AS (SELECT record_name, id, type, min(frameID) AS start_frame, max(frameID) AS end_frame, min(timestampSec) AS start_ts, max(timestampSec) AS end_ts FROM ok GROUP BY record_name, id, type), trk AS (SELECT record_name, id, type, CASE WHEN start_ts IS NULL OR isnan(start_ts) THEN NULL ELSE strftime(make_timestamp(trunc(start_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE strftime(make_timestamp(trunc(end_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time, start_frame, end_frame FROM ext WHERE start_frame <> end_frame), sig AS (SELECT record_name, frame_pos, sequenceNum AS seq, autoDrivingCar.timestampSec AS ts, CASE WHEN trafficSignal.currentSignal IS NOT NULL AND trafficSignal.currentSignal <> 'None' THEN 1 ELSE 0 END AS ind FROM cur), grp AS (SELECT *, sum(1 - ind) OVER (PARTITION BY record_name ORDER BY frame_pos ROWS UNBOUNDED PRECEDING) AS g FROM sig), runs AS (SELECT record_name, g, min(frame_pos) AS start_pos, max(frame_pos) AS end_pos, count(*) AS n, arg_min_null(seq, frame_pos) AS start_frame, arg_max_null(seq, frame_pos) AS end_frame, arg_min_null(ts, frame_pos) AS start_ts, arg_max_null(ts, frame_pos) AS end_ts FROM grp WHERE ind = 1 GROUP BY record_name, g), ivl AS (SELECT record_name, start_pos, end_pos, start_frame, end_frame, CASE WHEN start_ts IS NULL OR isnan(start_ts) THEN NULL ELSE strftime(make_timestamp(trunc(start_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE strftime(make_timestamp(trunc(end_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time FROM runs WHERE n >= 2), enc AS (SELECT record_name, 'traffic_light' AS kind, NULL::VARCHAR AS id, start_pos, start_frame, end_frame, start_time, end_time FROM ivl UNION ALL SELECT record_name, lower(type), id, NULL::BIGINT, start_frame, end_frame, start_time, end_time FROM trk WHERE type IN ('PEDESTRIAN', 'VEHICLE', 'BICYCLE')), fc AS (SELECT record_name, count(*)::BIGINT AS frame_count FROM cur GROUP BY record_name), cnt AS (SELECT fc.record_name, fc.frame_count, count(e.kind) FILTER (WHERE e.kind = 'traffic_light')::BIGINT AS traffic_light_count, count(e.kind) FILTER (WHERE e.kind = 'pedestrian')::BIGINT AS pedestrian_count, count(e.kind) FILTER (WHERE e.kind = 'vehicle')::BIGINT AS vehicle_count, count(e.kind) FILTER (WHERE e.kind = 'bicycle')::BIGINT AS bicycle_count FROM fc LEFT JOIN enc e ON e.record_name = fc.record_name GROUP BY fc.record_name, fc.frame_count), cnt6 AS (SELECT *, pedestrian_count + vehicle_count + bicycle_count AS object_encounter_count FROM cnt), t AS (SELECT * FROM cnt6),
d AS (SELECT record_name, CAST(make_timestamp(trunc(min(CASE WHEN NOT isnan(autoDrivingCar.timestampSec) THEN autoDrivingCar.timestampSec END))::BIGINT * 1000000) AS DATE) AS day FROM cur GROUP BY record_name)
SELECT d.day, count(*)::BIGINT AS recordings, sum(frame_count)::BIGINT AS frames, sum(traffic_light_count)::BIGINT AS traffic_light,
       sum(pedestrian_count)::BIGINT AS pedestrian, sum(vehicle_count)::BIGINT AS vehicle, sum(bicycle_count)::BIGINT AS bicycle
FROM t JOIN d ON t.record_name = d.record_name GROUP BY d.day
