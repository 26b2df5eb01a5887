-- uses: classify_events
SELECT region, vessel_id, proximity_zone, event_type, count(*) AS event_count
FROM classify_events WHERE vessel_id IS NOT NULL GROUP BY ALL
