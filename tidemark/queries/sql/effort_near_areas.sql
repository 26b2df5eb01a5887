-- uses: simple_area_rings
WITH given_points AS (
    SELECT *, 10 / 111 AS reach FROM raw_fishing_effort
    WHERE vessel_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
),
tested_rings AS (FROM simple_area_rings),
best AS (
    FROM $point_distances WHERE is_inside OR distance <= 10 / 111
    QUALIFY row_number() OVER (PARTITION BY region, lon, lat ORDER BY is_inside DESC, mpa_id) = 1
)
SELECT region, mpa_id, coalesce(sum(hours) FILTER (is_inside), 0) AS hours_inside,
       coalesce(sum(hours) FILTER (NOT is_inside), 0) AS hours_edge, count(*) AS reports,
       count(DISTINCT vessel_id) AS vessels
FROM given_points JOIN best USING (region, lon, lat)
GROUP BY ALL
