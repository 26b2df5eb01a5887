-- uses: region_sites
WITH given_rings AS (
    SELECT * REPLACE (ring_id || z AS ring_id), 10 * 360 / (4096 * 2 ** z) AS tolerance
    FROM (SELECT *, unnest(range(9))::INT AS z FROM site_rings SEMI JOIN region_sites USING (feature_id))
),
shown AS (
    FROM $simplified_rings WHERE len(simpler) >= 4
    QUALIFY min(ring_no) OVER (PARTITION BY feature_id, z, polygon_no) = 1
),
placed AS (
    SELECT feature_id, z, polygon_no, least(greatest(floor((p.x + 180) / 360 * 2 ** z), 0), 2 ** z - 1)::INT AS x,
           least(greatest(floor((1 - asinh(tan(radians(p.y))) / pi()) / 2 * 2 ** z), 0), 2 ** z - 1)::INT AS y
    FROM (SELECT feature_id, z, polygon_no, unnest(simpler) AS p FROM shown)
),
by_column AS (
    SELECT feature_id, z, unnest(generate_series(min(x), max(x)))::INT AS x, generate_series(min(y), max(y)) AS ys,
           count(DISTINCT polygon_no)::INT AS polygon_count, count(*)::INT AS vertex_count
    FROM placed GROUP BY feature_id, z
)
SELECT region, z, x, unnest(ys)::INT AS y, feature_id, site_id, polygon_count, vertex_count
FROM by_column JOIN region_sites USING (feature_id)
