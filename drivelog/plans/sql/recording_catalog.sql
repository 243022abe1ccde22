-- One catalogue row per stored recording.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la),
a AS (SELECT record_name, count(*)::BIGINT AS frame_count, count(DISTINCT source_file)::BIGINT AS files,
             min(CASE WHEN NOT isnan(autoDrivingCar.timestampSec) THEN autoDrivingCar.timestampSec END) AS first_sec,
             max(CASE WHEN NOT isnan(autoDrivingCar.timestampSec) THEN autoDrivingCar.timestampSec END) AS last_sec
      FROM cur GROUP BY record_name),
l AS (SELECT record_name, count(DISTINCT loaded_at)::BIGINT AS loads FROM frames GROUP BY record_name)
SELECT a.record_name, a.frame_count, l.loads, a.files, a.first_sec, a.last_sec,
       a.record_name IN (SELECT record_name FROM stored_summaries) AS has_summary
FROM a JOIN l ON a.record_name = l.record_name
