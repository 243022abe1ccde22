-- Least and greatest frame_pos and sequenceNum of current frames.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, min(frame_pos) AS min_pos, max(frame_pos) AS max_pos,
       min(sequenceNum) AS min_seq, max(sequenceNum) AS max_seq
FROM cur GROUP BY record_name
