-- uses: dedupe_events, area_rings
WITH projected AS (
    SELECT *, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(least(greatest(lat, -89), 89)))) AS y
    FROM dedupe_events
),
held AS (
    WITH given_points AS (SELECT *, 0 AS reach FROM projected WHERE located), tested_rings AS (FROM area_rings)
    SELECT DISTINCT region, lon, lat, 'inside' AS zone FROM $point_distances WHERE is_inside
),
reached AS (
    WITH given_points AS (SELECT region, x AS lon, y AS lat, 10000 AS reach FROM projected WHERE located),
    tested_rings AS (
        SELECT * REPLACE ([
            {'x': 6378137 * radians(p.x), 'y': 6378137 * asinh(tan(radians(least(greatest(p.y, -89), 89))))}
            FOR p IN ring] AS ring)
        FROM area_rings
    )
    SELECT DISTINCT region, lon AS x, lat AS y, 'edge' AS zone FROM $point_distances WHERE distance < 10000
)
SELECT region, event_id, event_type, lat, lon, vessel_id, coalesce(held.zone, reached.zone, 'outside') AS proximity_zone
FROM projected LEFT JOIN held USING (region, lon, lat) LEFT JOIN reached USING (region, x, y)
