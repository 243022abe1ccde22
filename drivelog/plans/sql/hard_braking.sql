-- Stretches of falling speed, by at least 5 in all and 3 a second, and what their frames show.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l
  ON f.record_name = l.record_name AND f.loaded_at = l.la),
moving AS (SELECT record_name, frame_pos, autoDrivingCar.timestampSec AS ts, autoDrivingCar.speed AS speed,
    trafficSignal.currentSignal AS signal, sequenceNum, object
  FROM cur WHERE isfinite(autoDrivingCar.timestampSec) AND isfinite(autoDrivingCar.speed)
  QUALIFY row_number() OVER (PARTITION BY record_name, ts ORDER BY frame_pos) = 1),
steps AS (SELECT *, coalesce(speed < lag(speed) OVER w, false) AS falls FROM moving WINDOW w AS (PARTITION BY record_name ORDER BY ts)),
-- A frame whose speed did not fall starts a stretch, which goes on as long as the speed falls.
stretches AS (SELECT *, sum(CASE WHEN falls THEN 0 ELSE 1 END) OVER (PARTITION BY record_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS g FROM steps),
braking AS (SELECT record_name, g, arg_min(frame_pos, ts) AS start_pos, arg_max(frame_pos, ts) AS end_pos, arg_min(speed, ts) AS start_speed,
    arg_max(speed, ts) AS end_speed, max(ts) - min(ts) AS seconds, arg_min_null(signal, ts) AS signal
  FROM stretches GROUP BY record_name, g HAVING count(*) > 1),
kept AS (SELECT * FROM braking WHERE start_speed - end_speed >= 5 AND (start_speed - end_speed) / seconds >= 3),
seen AS (SELECT s.record_name, s.g, u.d.id AS id, u.d.type AS type
  FROM stretches s JOIN kept USING (record_name, g), LATERAL (SELECT unnest(s.object) AS d) u
  WHERE s.sequenceNum IS NOT NULL AND u.d.id IS NOT NULL AND u.d.timestampSec IS NOT NULL AND NOT isnan(u.d.timestampSec))
SELECT k.record_name, k.start_pos, k.end_pos, k.start_speed, k.end_speed, k.seconds, k.signal,
  count(DISTINCT s.id) FILTER (WHERE s.type = 'PEDESTRIAN')::BIGINT AS pedestrians,
  count(DISTINCT s.id) FILTER (WHERE s.type = 'VEHICLE')::BIGINT AS vehicles,
  count(DISTINCT s.id) FILTER (WHERE s.type = 'BICYCLE')::BIGINT AS bicycles
FROM kept k LEFT JOIN seen s ON s.record_name = k.record_name AND s.g = k.g
GROUP BY ALL
