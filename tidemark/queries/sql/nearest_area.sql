-- uses: dedupe_events, simple_area_rings
-- The nearest outline is no further away than the nearest of the rings' first positions.
WITH given_points AS (
    SELECT region, event_id, lon, lat, min(sqrt(pow(lon - p.x, 2) + pow(lat - p.y, 2))) + 1e-6 AS reach
    FROM dedupe_events JOIN (SELECT region, ring[1] AS p FROM simple_area_rings) USING (region)
    WHERE located GROUP BY ALL
),
tested_rings AS (FROM simple_area_rings)
SELECT region, event_id, mpa_id, if(is_inside, 0, round(distance, 7)) AS distance_deg
FROM given_points JOIN $point_distances USING (region, lon, lat)
QUALIFY row_number() OVER (PARTITION BY region, event_id ORDER BY distance_deg NULLS LAST, mpa_id) = 1
