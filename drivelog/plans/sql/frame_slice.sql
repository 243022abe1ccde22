-- Current frames of record_0 at positions -99 up to -2, both from the end, end excluded.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la),
p AS (SELECT *, (row_number() OVER (ORDER BY frame_pos) - 1)::BIGINT AS position, count(*) OVER () AS n FROM cur WHERE record_name = 'record_0'),
b AS (SELECT *, greatest(n - 99, 0) AS lo, greatest(n - 2, 0) AS hi FROM p)
SELECT position, doc_id, record_name, source_file, frame_pos, sequenceNum, autoDrivingCar, trafficSignal, object, loaded_at
FROM b WHERE position >= lo AND position < hi
