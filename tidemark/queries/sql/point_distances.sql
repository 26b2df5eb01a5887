-- Every row of given_points against every side of the same region's tested_rings, summed up per area.
-- A distance beyond the point's reach is left out, so that only the few pairs that matter are held in memory.
WITH sides AS (SELECT region, mpa_id, polygon_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM tested_rings),
pairs AS (
    SELECT region, lon, lat, reach, mpa_id, polygon_id,
           b.x - a.x AS dx, b.y - a.y AS dy, lon - a.x AS px, lat - a.y AS py,
           if(dx = 0 AND dy = 0, 0, least(greatest((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1)) AS t,
           px - t * dx AS gap_x, py - t * dy AS gap_y, sqrt(gap_x * gap_x + gap_y * gap_y) AS gap,
           dx * py = dy * px AND px * (lon - b.x) <= 0 AND py * (lat - b.y) <= 0 AS touches,
           (a.y > lat) != (b.y > lat) AND lon < a.x + py * dx / dy AS crosses
    FROM (SELECT DISTINCT region, lon, lat, reach FROM given_points) JOIN sides USING (region)
),
per_polygon AS (
    SELECT region, lon, lat, mpa_id, polygon_id, count(*) FILTER (crosses) % 2 = 1 AND NOT bool_or(touches) AS holds,
           min(gap) FILTER (gap <= reach) AS distance
    FROM pairs WHERE crosses OR touches OR gap <= reach
    GROUP BY region, lon, lat, mpa_id, polygon_id
)
SELECT region, lon, lat, mpa_id, bool_or(holds) AS is_inside, min(distance) AS distance FROM per_polygon GROUP BY ALL
