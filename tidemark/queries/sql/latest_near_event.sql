-- uses: classify_events
SELECT region, vessel_id, event_id, start_ts, lon, lat, mpa_id, proximity_zone
FROM classify_events WHERE vessel_id IS NOT NULL AND proximity_zone != 'outside'
QUALIFY row_number() OVER (PARTITION BY region, vessel_id ORDER BY start_ts DESC NULLS LAST, event_id) = 1
