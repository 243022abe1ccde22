-- Boundary frames by the earlier summary job's rule, paired first with second, third with fourth.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), sig AS (SELECT record_name, frame_pos, sequenceNum AS seq, autoDrivingCar.timestampSec AS ts, CASE WHEN trafficSignal.currentSignal IS NOT NULL AND trafficSignal.currentSignal <> 'None' THEN 1 ELSE 0 END AS ind FROM cur), grp AS (SELECT *, sum(1 - ind) OVER (PARTITION BY record_name ORDER BY frame_pos ROWS UNBOUNDED PRECEDING) AS g FROM sig), runs AS (SELECT record_name, g, min(frame_pos) AS start_pos, max(frame_pos) AS end_pos, count(*) AS n, arg_min_null(seq, frame_pos) AS start_frame, arg_max_null(seq, frame_pos) AS end_frame, arg_min_null(ts, frame_pos) AS start_ts, arg_max_null(ts, frame_pos) AS end_ts FROM grp WHERE ind = 1 GROUP BY record_name, g),
num AS (SELECT *, row_number() OVER (PARTITION BY record_name ORDER BY frame_pos) - 1 AS i,
               count(*) OVER (PARTITION BY record_name) AS n,
               lag(ind) OVER (PARTITION BY record_name ORDER BY frame_pos) AS p,
               lead(ind) OVER (PARTITION BY record_name ORDER BY frame_pos) AS q FROM sig),
f AS (SELECT *, (i > 0 AND p <> ind) AS opens, (i < n - 1 AND q <> ind) AS closes FROM num),
b AS (SELECT *, row_number() OVER (PARTITION BY record_name ORDER BY frame_pos) - 1 AS k FROM f
      WHERE ind = 1 AND ((opens AND i < n - 1) OR (closes AND i > 0) OR (NOT opens AND i = n - 1) OR (NOT closes AND i = 0))),
pr AS (SELECT record_name, k // 2 AS pair, count(*) AS c,
              arg_min_null(frame_pos, k) AS start_pos, arg_max_null(frame_pos, k) AS end_pos,
              arg_min_null(seq, k) AS start_frame, arg_max_null(seq, k) AS end_frame,
              arg_min_null(ts, k) AS start_ts, arg_max_null(ts, k) AS end_ts
       FROM b GROUP BY record_name, k // 2)
SELECT record_name, start_pos, end_pos, start_frame, end_frame, CASE WHEN start_ts IS NULL OR isnan(start_ts) THEN NULL ELSE strftime(make_timestamp(trunc(start_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN end_ts IS NULL OR isnan(end_ts) THEN NULL ELSE strftime(make_timestamp(trunc(end_ts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time
FROM pr WHERE c = 2
