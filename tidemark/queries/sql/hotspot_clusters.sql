-- uses: hotspot_cells
WITH RECURSIVE hot AS (FROM hotspot_cells QUALIFY intensity >= 2 * avg(intensity) OVER (PARTITION BY region)),
beside AS (
    SELECT region, a.cell_id, b.cell_id AS neighbour FROM hot a JOIN hot b USING (region)
    WHERE abs(a.q - b.q) + abs(a.r - b.r) + abs(a.q + a.r - b.q - b.r) = 2
),
reached(region, origin, cell_id) AS (
    SELECT region, cell_id, cell_id FROM hot
    UNION
    SELECT region, origin, neighbour FROM reached JOIN beside USING (region, cell_id)
)
SELECT region, origin AS cell_id, max(hot.intensity) FILTER (hot.cell_id = origin) AS intensity,
       first(hot.cell_id ORDER BY hot.intensity DESC, hot.cell_id) AS cluster_id, count(*) AS cluster_cells,
       sum(hot.intensity)::BIGINT AS cluster_intensity
FROM reached JOIN hot USING (region, cell_id)
GROUP BY region, origin
