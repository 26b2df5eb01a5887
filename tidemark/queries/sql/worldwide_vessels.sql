-- uses: site_shapes
-- The worldwide run without the forest's scores.
WITH world_events AS (SELECT * REPLACE ('world' AS region) FROM raw_events)
FROM (
    WITH raw_events AS (FROM world_events),
    raw_fishing_effort AS (SELECT *, 'world' AS region FROM daily_effort),
    raw_mpas AS (SELECT 'world' AS region, site_id, name, iucn_cat, geom FROM site_shapes)
    FROM $alerted_vessels
)
