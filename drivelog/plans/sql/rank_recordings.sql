-- Latest stored documents ranked ascending by vehicle_count.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_name ORDER BY stored_at DESC, summary_id DESC) AS rn FROM stored_summaries) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY vehicle_count ASC NULLS FIRST, record_name COLLATE "C")::BIGINT AS position,
       record_name, summary_id, traffic_light_count, pedestrian_count, vehicle_count, bicycle_count, frame_count, object_encounter_count
FROM latest
