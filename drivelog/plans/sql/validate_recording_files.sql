-- Status, frame count and re-delivery of each landing file.
WITH files AS (SELECT file_name, split_part(file_name, '.', 1) AS record_name, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS js FROM recording_files), checked AS (SELECT *, json_type(js) = 'ARRAY' AS is_array, json_array_length(CASE WHEN json_type(js) = 'ARRAY' THEN js ELSE '[]' END) AS n, coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_type(js) = 'ARRAY' THEN js ELSE '[]' END, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) AS all_objects FROM files)
SELECT c.file_name, c.record_name,
       CASE WHEN NOT coalesce(c.is_array, false) THEN 'invalid' WHEN c.n = 0 THEN 'empty' WHEN NOT c.all_objects THEN 'invalid' ELSE 'ok' END AS status,
       (CASE WHEN coalesce(c.is_array, false) AND c.n > 0 AND c.all_objects THEN c.n ELSE 0 END)::BIGINT AS frames,
       c.record_name IN (SELECT record_name FROM frames) AS redelivery
FROM checked c
