-- Time span and frame rate of current frames.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la),
t AS (SELECT record_name,
             CASE WHEN autoDrivingCar.timestampSec IS NULL OR isnan(autoDrivingCar.timestampSec) THEN NULL
                  ELSE autoDrivingCar.timestampSec END AS ts
      FROM cur),
a AS (SELECT record_name, count(*)::BIGINT AS frames, count(ts)::BIGINT AS timed_frames,
             min(ts) AS first_sec, max(ts) AS last_sec FROM t GROUP BY record_name)
SELECT record_name, frames, timed_frames, first_sec, last_sec, last_sec - first_sec AS duration_sec,
       CASE WHEN last_sec - first_sec <> 0 THEN (timed_frames - 1) / (last_sec - first_sec) END AS fps
FROM a
