-- Frames answering every valid logged frame request.
WITH cur AS (SELECT f.* FROM frames f JOIN (SELECT record_name, max(loaded_at) AS la FROM frames GROUP BY record_name) l ON f.record_name = l.record_name AND f.loaded_at = l.la), req AS (SELECT DISTINCT * FROM api_requests), fr AS (SELECT *, regexp_full_match(frame_start, '\s*[+-]?[0-9]+\s*') AND regexp_full_match(frame_end, '\s*[+-]?[0-9]+\s*') AS ints FROM req WHERE route = '/api_request_frame'), vr AS (SELECT *, TRY_CAST(regexp_extract(frame_start, '[+-]?[0-9]+') AS BIGINT) AS lo, TRY_CAST(regexp_extract(frame_end, '[+-]?[0-9]+') AS BIGINT) AS hi FROM fr WHERE record_name IS NOT NULL AND ints)
SELECT vr.request_id, vr.record_name, cur.doc_id, cur.frame_pos, cur.sequenceNum
FROM vr JOIN cur ON cur.record_name = vr.record_name AND cur.sequenceNum BETWEEN vr.lo AND vr.hi
