-- uses: hotspot_cells
WITH placed AS (
    SELECT region, z, least(greatest(floor((lon + 180) / 360 * 2 ** z), 0), 2 ** z - 1)::INT AS x,
           least(greatest(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** z), 0), 2 ** z - 1)::INT AS y,
           cell_id, intensity
    FROM (SELECT *, unnest(range(9))::INT AS z FROM hotspot_cells)
)
SELECT *, count(*) OVER (PARTITION BY region, z, x, y) AS tile_cells
FROM placed
QUALIFY row_number() OVER (PARTITION BY region, z, x, y ORDER BY intensity DESC, cell_id) <= 500
