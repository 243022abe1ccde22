-- Neighbouring current frames whose sequence numbers do not step by one.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la),
p AS (SELECT record_name, frame_pos, sequenceNum AS seq,
             lag(sequenceNum) OVER (PARTITION BY record_name ORDER BY frame_pos) AS prev_seq,
             lag(frame_pos) OVER (PARTITION BY record_name ORDER BY frame_pos) AS prev_pos
      FROM cur)
SELECT record_name, frame_pos, prev_seq, seq,
       CASE WHEN seq - prev_seq > 1 THEN 'gap' WHEN seq = prev_seq THEN 'repeat' ELSE 'backward' END AS kind,
       (CASE WHEN seq - prev_seq > 1 THEN seq - prev_seq - 1 ELSE 0 END)::BIGINT AS missing
FROM p WHERE prev_pos IS NOT NULL AND prev_seq IS NOT NULL AND seq IS NOT NULL AND seq - prev_seq <> 1
