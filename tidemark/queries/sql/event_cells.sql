-- uses: dedupe_events, hex_grids
-- The nearest of the nine cells around each event, at every resolution.
WITH projected AS (
    SELECT region, event_id, event_type, vessel_id, resolution, s,
           6371 * radians(lon) * cos0 AS x, 6371 * sin(radians(lat)) / cos0 AS y
    FROM dedupe_events JOIN hex_grids USING (region) WHERE located
),
around AS (
    SELECT *, round(x / (s * sqrt(3)) - r / 2)::BIGINT + unnest([-1, 0, 1]) AS q
    FROM (SELECT *, round(y / (1.5e0 * s))::BIGINT + unnest([-1, 0, 1]) AS r FROM projected)
)
SELECT region, event_id, event_type, vessel_id, resolution, q, r, q || ':' || r AS cell_id
FROM around
QUALIFY row_number() OVER (
    PARTITION BY region, event_id, resolution
    ORDER BY pow(x - s * sqrt(3) * (q + r / 2), 2) + pow(y - 1.5e0 * s * r, 2), r, q DESC) = 1
