-- uses: extract_monthly_effort, region_sites
-- The run from the worldwide feeds without the forest's scores.
WITH time_texts AS (SELECT start_time AS text FROM raw_events),
selected_events AS (
    SELECT e.* REPLACE (r.region AS region)
    FROM raw_events e JOIN $readable_times ON text = start_time
    JOIN region_catalog r ON e.position.lon BETWEEN min_lon AND max_lon AND e.position.lat BETWEEN min_lat AND max_lat
    WHERE moment::DATE BETWEEN start_date AND end_date AND list_contains(event_types, event_type)
),
selected_areas AS (
    SELECT region, r.site_id, r.name, r.iucn_cat, geom FROM region_sites r JOIN site_shapes USING (feature_id)
)
FROM (
    WITH raw_events AS (FROM selected_events), raw_fishing_effort AS (FROM extract_monthly_effort),
    raw_mpas AS (FROM selected_areas)
    FROM $numbered_vessels
)
