-- Frame requests that cannot be answered, with the reason.
WITH req AS (SELECT DISTINCT * FROM api_requests),
r AS (SELECT request_id, received_at, route, record_name,
             CASE WHEN route = '/api_request_frame' THEN
                    CASE WHEN record_name IS NULL THEN 'no_record'
                         WHEN NOT coalesce(regexp_full_match(frame_start, '\s*[+-]?[0-9]+\s*') AND regexp_full_match(frame_end, '\s*[+-]?[0-9]+\s*'), false) THEN 'bad_bounds' END
                  WHEN route = '/api_spark_search' THEN
                    CASE WHEN sort_key IS NULL OR sort_key NOT IN ('traffic_light_count', 'pedestrian_count', 'vehicle_count', 'bicycle_count', 'frame_count', 'object_encounter_count', 'record_name') THEN 'bad_sort_key' END
                  WHEN route = '/api_get_records_array' THEN NULL
                  ELSE 'unknown_route' END AS reason
      FROM req)
SELECT request_id, record_name, reason FROM r WHERE route = '/api_request_frame' AND reason IS NOT NULL
