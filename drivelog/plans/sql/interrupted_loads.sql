-- Recordings with more than one load.
WITH l AS (SELECT record_name, loaded_at, count(*) AS n FROM frames GROUP BY ALL)
SELECT record_name, count(*)::BIGINT AS loads, max(loaded_at) AS latest_load,
       arg_max(n, loaded_at)::BIGINT AS current_frames, (sum(n) - arg_max(n, loaded_at))::BIGINT AS superseded_frames
FROM l GROUP BY record_name HAVING count(*) > 1
