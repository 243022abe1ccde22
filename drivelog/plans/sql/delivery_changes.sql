-- Deliveries of a recording compared with the one before, as sorted lists of canonical frames for each sequence number.
WITH files AS (
  SELECT file_name, split_part(file_name, '.', 1) AS record_name, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS js FROM recording_files
), arrays AS (
  SELECT record_name, js FROM files WHERE json_type(js) = 'ARRAY'
), elements AS (
  SELECT record_name, unnest(json_extract(js, '$[*]')) AS e FROM arrays
  WHERE list_bool_and(list_transform(json_extract(js, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
), waiting AS (
  SELECT record_name, NULL::TIMESTAMP AS loaded_at,
    CASE WHEN json_type(e, '$.sequenceNum') IN ('BIGINT', 'UBIGINT') THEN (e->>'$.sequenceNum')::BIGINT END AS seq,
    e->>'$.trafficSignal.currentSignal' AS signal,
    TRY_CAST(e->>'$.autoDrivingCar.timestampSec' AS DOUBLE) AS ts, TRY_CAST(e->>'$.autoDrivingCar.speed' AS DOUBLE) AS speed,
    TRY_CAST(e->>'$.autoDrivingCar.heading' AS DOUBLE) AS heading,
    CASE WHEN json_type(e, '$.object') = 'ARRAY' THEN list_transform(json_extract(e, '$.object[*]'),
      lambda d: {'id': d->>'$.id', 'type': d->>'$.type', 'at': TRY_CAST(d->>'$.timestampSec' AS DOUBLE)}) END AS objects
  FROM elements
), deliveries AS (
  SELECT record_name, loaded_at::TIMESTAMP AS loaded_at, sequenceNum AS seq, trafficSignal.currentSignal AS signal, autoDrivingCar.timestampSec AS ts,
    autoDrivingCar.speed AS speed, autoDrivingCar.heading AS heading,
    list_transform(object, lambda d: {'id': d.id, 'type': d.type, 'at': d.timestampSec}) AS objects
  FROM frames
  UNION ALL SELECT * FROM waiting
), numbered AS (
  SELECT record_name, loaded_at IS NULL AS waiting, coalesce(seq::VARCHAR, 'none') AS seq,
    dense_rank() OVER (PARTITION BY record_name ORDER BY loaded_at NULLS LAST) AS delivery,
    {'s': signal, 't': CASE WHEN NOT isnan(ts) THEN ts END, 'v': CASE WHEN NOT isnan(speed) THEN speed END, 'h': CASE WHEN NOT isnan(heading) THEN heading END,
     'o': list_transform(coalesce(objects, []), lambda d: {'id': d.id, 'type': d.type, 'at': CASE WHEN NOT isnan(d.at) THEN d.at END})}::VARCHAR AS frame
  FROM deliveries
), content AS (
  SELECT record_name, delivery, seq, list(frame ORDER BY frame) AS frames FROM numbered GROUP BY ALL
), compared AS (
  SELECT coalesce(n.record_name, b.record_name) AS record_name, coalesce(n.delivery, b.delivery + 1) AS delivery, n.frames AS now, b.frames AS before
  FROM content n FULL JOIN content b ON n.record_name = b.record_name AND n.delivery = b.delivery + 1 AND n.seq = b.seq
), sizes AS (
  SELECT record_name, delivery, waiting, count(*) AS frames FROM numbered GROUP BY ALL
)
SELECT record_name, delivery, s.waiting, s.frames, count(*) FILTER (before IS NULL) AS added, count(*) FILTER (now IS NULL) AS removed,
  count(*) FILTER (now <> before) AS changed, count(*) FILTER (now = before) AS unchanged
FROM compared JOIN sizes s USING (record_name, delivery) WHERE delivery > 1 GROUP BY ALL
