-- uses: stage_areas
WITH polygons AS (
    SELECT *, row_number() OVER (ORDER BY region, mpa_id, polygon) AS polygon_id
    FROM (SELECT region, mpa_id, unnest(geom) AS polygon FROM stage_areas)
)
SELECT region, mpa_id, polygon_id, [polygon_id, generate_subscripts(polygon, 1)]::VARCHAR AS ring_id,
       unnest(polygon) AS ring
FROM polygons
