-- Valid frame requests per recording and UTC day.
WITH req AS (SELECT DISTINCT * FROM api_requests), fr AS (SELECT *, regexp_full_match(frame_start, '\s*[+-]?[0-9]+\s*') AND regexp_full_match(frame_end, '\s*[+-]?[0-9]+\s*') AS ints FROM req WHERE route = '/api_request_frame'), vr AS (SELECT *, TRY_CAST(regexp_extract(frame_start, '[+-]?[0-9]+') AS BIGINT) AS lo, TRY_CAST(regexp_extract(frame_end, '[+-]?[0-9]+') AS BIGINT) AS hi FROM fr WHERE record_name IS NOT NULL AND ints)
SELECT record_name, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*)::BIGINT AS requests,
       count(DISTINCT client_addr)::BIGINT AS clients,
       coalesce(sum(CASE WHEN lo <= hi THEN hi - lo + 1 END), 0)::BIGINT AS frames_asked
FROM vr GROUP BY ALL
