-- uses: site_rings
WITH given_rings AS (SELECT *, 0.001::DOUBLE AS tolerance FROM site_rings),
polygons AS (
    SELECT feature_id, polygon_no, list(if(len(simpler) >= 4, simpler, ring) ORDER BY ring_no) AS polygon,
           sum(len(ring)) AS positions
    FROM $simplified_rings GROUP BY ALL
)
SELECT feature_id, list(polygon ORDER BY polygon_no) AS geom, sum(positions)::INT AS vertices_before,
       sum(len(flatten(polygon)))::INT AS vertices_after
FROM polygons GROUP BY ALL
