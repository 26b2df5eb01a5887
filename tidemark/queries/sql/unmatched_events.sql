-- uses: event_area_matches
SELECT region, event_id, event_type, lat, lon, vessel_id
FROM dedupe_events ANTI JOIN event_area_matches USING (region, event_id)
