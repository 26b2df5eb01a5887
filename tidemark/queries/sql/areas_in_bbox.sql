-- uses: site_rings, region_catalog
-- A polygon meets a box if it has a position in it, has a side that touches a diagonal of it, or holds its corner.
WITH sides AS (SELECT feature_id, polygon_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM site_rings),
turns AS (
    SELECT r.*, feature_id, polygon_no, a, b,
           [sign((b.x - a.x) * (c[2] - a.y) - (b.y - a.y) * (c[1] - a.x))
            FOR c IN [[r.min_lon, r.min_lat], [r.max_lon, r.max_lat], [r.min_lon, r.max_lat], [r.max_lon, r.min_lat]]]
                AS turn
    FROM sides JOIN site_shapes s USING (feature_id)
    JOIN region_catalog r
      ON s.min_lon <= r.max_lon AND s.max_lon >= r.min_lon AND s.min_lat <= r.max_lat AND s.max_lat >= r.min_lat
),
meeting AS (
    SELECT DISTINCT region, feature_id FROM turns GROUP BY region, feature_id, polygon_no
    HAVING bool_or(a.x BETWEEN min_lon AND max_lon AND a.y BETWEEN min_lat AND max_lat)
        OR bool_or(least(a.x, b.x) <= max_lon AND greatest(a.x, b.x) >= min_lon
                   AND least(a.y, b.y) <= max_lat AND greatest(a.y, b.y) >= min_lat
                   AND (turn[1] * turn[2] <= 0 OR turn[3] * turn[4] <= 0))
        OR count(*) FILTER ((a.y > min_lat) != (b.y > min_lat)
                            AND min_lon < a.x + (min_lat - a.y) * (b.x - a.x) / (b.y - a.y)) % 2 = 1
)
SELECT region, feature_id, site_id, name, iucn_cat FROM meeting JOIN site_shapes USING (feature_id)
