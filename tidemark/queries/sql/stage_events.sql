WITH time_texts AS (SELECT unnest([start_time, end_time]) AS text FROM raw_events),
times AS $readable_times
SELECT id AS event_id, region, event_type, e.type AS source_type, began.moment AS start_ts, ended.moment AS end_ts,
       e.position.lat AS lat, e.position.lon AS lon, vessel.id AS vessel_id, vessel.name AS vessel_name,
       vessel.flag AS vessel_flag, vessel.type AS vessel_type, met_vessel_id, landed_at
FROM raw_events e
LEFT JOIN times began ON began.text = start_time
LEFT JOIN times ended ON ended.text = end_time
WHERE id IS NOT NULL
