-- Car time of every current frame as UTC text.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, frame_pos, CASE WHEN autoDrivingCar.timestampSec IS NULL OR isnan(autoDrivingCar.timestampSec) THEN NULL ELSE strftime(make_timestamp(trunc(autoDrivingCar.timestampSec)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS time_text FROM cur
