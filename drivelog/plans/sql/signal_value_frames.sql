-- Current frames per recording and exact signal value.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la),
g AS (SELECT record_name, trafficSignal.currentSignal AS signal, count(*)::BIGINT AS frames FROM cur GROUP BY ALL)
SELECT record_name, signal, frames, frames / sum(frames) OVER (PARTITION BY record_name) AS share FROM g
