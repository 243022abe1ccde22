-- Rank of each current frame by sequenceNum (nulls last), then frame_pos.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la)
SELECT record_name, frame_pos, sequenceNum,
       (row_number() OVER (PARTITION BY record_name ORDER BY sequenceNum ASC NULLS LAST, frame_pos) - 1)::BIGINT AS ordinal
FROM cur
