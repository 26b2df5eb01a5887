-- uses: stage_events, stage_areas
SELECT 'stage_events' AS table_name, region, event_id AS key_value, count(*) AS copies,
       count(DISTINCT (event_type, start_ts, end_ts, lat, lon, vessel_id)) AS versions
FROM stage_events GROUP BY region, event_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_areas', region, mpa_id, count(*), count(DISTINCT (mpa_name, iucn_category, geom))
FROM stage_areas GROUP BY region, mpa_id HAVING count(*) > 1
