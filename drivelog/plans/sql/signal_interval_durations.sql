-- Frames and seconds of each signal interval.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), sig AS (SELECT record_name, frame_pos, sequenceNum AS seq, autoDrivingCar.timestampSec AS ts, CASE WHEN trafficSignal.currentSignal IS NOT NULL AND trafficSignal.currentSignal <> 'None' THEN 1 ELSE 0 END AS ind FROM cur), grp AS (SELECT *, sum(1 - ind) OVER (PARTITION BY record_name ORDER BY frame_pos ROWS UNBOUNDED PRECEDING) AS g FROM sig), runs AS (SELECT record_name, g, min(frame_pos) AS start_pos, max(frame_pos) AS end_pos, count(*) AS n, arg_min_null(seq, frame_pos) AS start_frame, arg_max_null(seq, frame_pos) AS end_frame, arg_min_null(ts, frame_pos) AS start_ts, arg_max_null(ts, frame_pos) AS end_ts FROM grp WHERE ind = 1 GROUP BY record_name, g)
SELECT record_name, start_pos, n::BIGINT AS frames,
       CASE WHEN start_ts IS NULL OR isnan(start_ts) OR end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE end_ts - start_ts END AS seconds
FROM runs WHERE n >= 2
