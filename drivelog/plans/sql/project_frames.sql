-- The four analysed fields of every current frame.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, frame_pos, autoDrivingCar.timestampSec AS timestamp, trafficSignal.currentSignal AS signal,
       sequenceNum AS frameID, object FROM cur
