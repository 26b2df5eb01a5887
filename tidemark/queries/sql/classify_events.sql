-- uses: event_area_matches, build_buffered_areas
WITH best AS (
    FROM event_area_matches QUALIFY row_number() OVER (PARTITION BY region, event_id ORDER BY is_inside DESC,
        mpa_id) = 1
)
SELECT region, event_id, event_type, start_ts, end_ts, lat, lon, vessel_id, vessel_flag, mpa_id, mpa_name,
       CASE is_inside WHEN true THEN 'inside' WHEN false THEN 'edge' ELSE 'outside' END AS proximity_zone
FROM dedupe_events LEFT JOIN best USING (region, event_id) LEFT JOIN build_buffered_areas USING (region, mpa_id)
