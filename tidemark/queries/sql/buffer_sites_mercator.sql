-- uses: site_shapes
WITH projected AS (
    SELECT feature_id, site_id, 6378137 * radians(p.x) AS x,
           6378137 * ln(tan(pi() / 4 + radians(least(greatest(p.y, -89), 89)) / 2)) AS y
    FROM (SELECT feature_id, site_id, unnest(flatten(flatten(geom))) AS p FROM site_shapes)
)
SELECT feature_id, site_id,
       degrees((min(x) - 10000) / 6378137) AS min_lon,
       degrees(2 * atan(exp((min(y) - 10000) / 6378137))) - 90 AS min_lat,
       degrees((max(x) + 10000) / 6378137) AS max_lon,
       degrees(2 * atan(exp((max(y) + 10000) / 6378137))) - 90 AS max_lat
FROM projected GROUP BY ALL
