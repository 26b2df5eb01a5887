-- uses: stage_events
SELECT region, event_id, event_type, start_ts, end_ts, lat, lon, vessel_id, vessel_flag, met_vessel_id, landed_at,
       count(*) OVER (PARTITION BY region, event_id) AS copies,
       (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS TRUE AS located
FROM stage_events
QUALIFY row_number() OVER (
    PARTITION BY region, event_id
    ORDER BY landed_at DESC, event_type, start_ts, end_ts, lat, lon, vessel_id, vessel_flag, met_vessel_id) = 1
