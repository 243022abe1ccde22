-- Summaries of the recordings built from every loadable landing file in one load.
WITH files AS (SELECT file_name, split_part(file_name, '.', 1) AS record_name, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS js FROM recording_files), checked AS (SELECT *, json_type(js) = 'ARRAY' AS is_array, json_array_length(CASE WHEN json_type(js) = 'ARRAY' THEN js ELSE '[]' END) AS n, coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_type(js) = 'ARRAY' THEN js ELSE '[]' END, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) AS all_objects FROM files), okf AS (SELECT * FROM checked WHERE coalesce(is_array, false) AND n > 0 AND all_objects), sizes AS (SELECT record_name, file_name, js, coalesce(sum(n) OVER (PARTITION BY record_name ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM okf), el AS (SELECT s.record_name, s.file_name, s.off + u.i - 1 AS frame_pos, u.e FROM sizes s, LATERAL (SELECT unnest(json_extract(s.js, '$[*]')) AS e, generate_subscripts(json_extract(s.js, '$[*]'), 1) AS i) u), cur AS (SELECT record_name, frame_pos, CASE WHEN json_type(e, '$.sequenceNum') IN ('BIGINT', 'UBIGINT') THEN (e->>'$.sequenceNum')::BIGINT END AS sequenceNum, CASE WHEN json_type(e, '$.autoDrivingCar') = 'OBJECT' THEN {'timestampSec': TRY_CAST(e->>'$.autoDrivingCar.timestampSec' AS DOUBLE)} END AS autoDrivingCar, CASE WHEN json_type(e, '$.trafficSignal') = 'OBJECT' THEN {'currentSignal': e->>'$.trafficSignal.currentSignal'} END AS trafficSignal, CASE WHEN json_type(e, '$.object') = 'ARRAY' THEN list_transform(json_extract(e, '$.object[*]'), lambda d: {'id': d->>'$.id', 'type': d->>'$.type', 'timestampSec': TRY_CAST(d->>'$.timestampSec' AS DOUBLE)}) END AS object FROM el), det AS (SELECT c.record_name, c.frame_pos, c.sequenceNum AS frameID, u.elem_pos::INTEGER AS elem_pos, u.d.id AS id, u.d.type AS type, u.d.timestampSec AS timestampSec FROM cur c, LATERAL (SELECT unnest(c.object) AS d, generate_subscripts(c.object, 1) - 1 AS elem_pos) u), ok AS (SELECT * FROM det WHERE frameID IS NOT NULL AND id IS NOT NULL AND type IS NOT NULL AND timestampSec IS NOT NULL AND NOT isnan(timestampSec)), ext AS (SELECT record_name, id, type, min(frameID) AS start_frame, max(frameID) AS end_frame, min(timestampSec) AS start_ts, max(timestampSec) AS end_ts FROM ok GROUP BY record_name, id, type), trk AS (SELECT record_name, id, type, CASE WHEN start_ts IS NULL OR isnan(start_ts) THEN NULL ELSE strftime(make_timestamp(trunc(start_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE strftime(make_timestamp(trunc(end_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time, start_frame, end_frame FROM ext WHERE start_frame <> end_frame), sig AS (SELECT record_name, frame_pos, sequenceNum AS seq, autoDrivingCar.timestampSec AS ts, CASE WHEN trafficSignal.currentSignal IS NOT NULL AND trafficSignal.currentSignal <> 'None' THEN 1 ELSE 0 END AS ind FROM cur), grp AS (SELECT *, sum(1 - ind) OVER (PARTITION BY record_name ORDER BY frame_pos ROWS UNBOUNDED PRECEDING) AS g FROM sig), runs AS (SELECT record_name, g, min(frame_pos) AS start_pos, max(frame_pos) AS end_pos, count(*) AS n, arg_min_null(seq, frame_pos) AS start_frame, arg_max_null(seq, frame_pos) AS end_frame, arg_min_null(ts, frame_pos) AS start_ts, arg_max_null(ts, frame_pos) AS end_ts FROM grp WHERE ind = 1 GROUP BY record_name, g), ivl AS (SELECT record_name, start_pos, end_pos, start_frame, end_frame, CASE WHEN start_ts IS NULL OR isnan(start_ts) THEN NULL ELSE strftime(make_timestamp(trunc(start_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE strftime(make_timestamp(trunc(end_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time FROM runs WHERE n >= 2), enc AS (SELECT record_name, 'traffic_light' AS kind, NULL::VARCHAR AS id, start_pos, start_frame, end_frame, start_time, end_time FROM ivl UNION ALL SELECT record_name, lower(type), id, NULL::BIGINT, start_frame, end_frame, start_time, end_time FROM trk WHERE type IN ('PEDESTRIAN', 'VEHICLE', 'BICYCLE')), fc AS (SELECT record_name, count(*)::BIGINT AS frame_count FROM cur GROUP BY record_name), lists AS (SELECT fc.record_name, fc.frame_count, list({'start_time': e.start_time, 'start_frame': e.start_frame, 'end_time': e.end_time, 'end_frame': e.end_frame} ORDER BY e.start_frame NULLS FIRST, e.end_frame NULLS FIRST, e.start_time NULLS FIRST, e.end_time NULLS FIRST) FILTER (WHERE e.kind = 'traffic_light') AS tl, list({'id': e.id, 'start_time': e.start_time, 'end_time': e.end_time, 'start_frame': e.start_frame, 'end_frame': e.end_frame} ORDER BY e.start_frame NULLS FIRST, e.end_frame NULLS FIRST, e.id NULLS FIRST) FILTER (WHERE e.kind = 'pedestrian') AS pe, list({'id': e.id, 'start_time': e.start_time, 'end_time': e.end_time, 'start_frame': e.start_frame, 'end_frame': e.end_frame} ORDER BY e.start_frame NULLS FIRST, e.end_frame NULLS FIRST, e.id NULLS FIRST) FILTER (WHERE e.kind = 'vehicle') AS ve, list({'id': e.id, 'start_time': e.start_time, 'end_time': e.end_time, 'start_frame': e.start_frame, 'end_frame': e.end_frame} ORDER BY e.start_frame NULLS FIRST, e.end_frame NULLS FIRST, e.id NULLS FIRST) FILTER (WHERE e.kind = 'bicycle') AS bi FROM fc LEFT JOIN enc e ON e.record_name = fc.record_name GROUP BY fc.record_name, fc.frame_count), summ AS (SELECT record_name, coalesce(tl, []) AS traffic_light_time, coalesce(pe, []) AS pedestrian_time, coalesce(ve, []) AS vehicle_time, coalesce(bi, []) AS bicycle_time, len(coalesce(tl, []))::BIGINT AS traffic_light_count, len(coalesce(pe, []))::BIGINT AS pedestrian_count, len(coalesce(ve, []))::BIGINT AS vehicle_count, len(coalesce(bi, []))::BIGINT AS bicycle_count, frame_count, (len(coalesce(pe, [])) + len(coalesce(ve, [])) + len(coalesce(bi, [])))::BIGINT AS object_encounter_count FROM lists)
SELECT * FROM summ
