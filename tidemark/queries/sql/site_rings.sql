-- uses: site_shapes
SELECT *, [feature_id, polygon_no, ring_no]::VARCHAR AS ring_id
FROM (
    SELECT feature_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT feature_id, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon FROM site_shapes)
)
