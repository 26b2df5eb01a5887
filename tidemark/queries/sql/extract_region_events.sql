-- uses: stage_events, region_catalog
SELECT r.region, event_id, event_type, start_ts, end_ts, lat, lon, vessel_id, count(*) AS copies
FROM stage_events JOIN region_catalog r ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
WHERE start_ts::DATE BETWEEN start_date AND end_date AND list_contains(event_types, event_type)
GROUP BY ALL
