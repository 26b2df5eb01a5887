-- uses: event_distances
WITH closest AS (SELECT region, event_id, bool_or(is_inside) AS held,
    min(distance) AS gap FROM event_distances GROUP BY ALL),
swept AS (
    SELECT region, vessel_id, buffer_km, held IS TRUE AS inside, (held OR gap <= buffer_km / 111) IS TRUE AS near
    FROM (SELECT *, unnest([2, 5, 10, 20]) AS buffer_km FROM dedupe_events) LEFT JOIN closest USING (region, event_id)
)
SELECT region, buffer_km, count(*) FILTER (inside) AS events_inside,
       count(*) FILTER (near AND NOT inside) AS events_edge,
       count(*) FILTER (NOT near) AS events_outside, count(DISTINCT vessel_id) FILTER (near) AS vessels_near
FROM swept GROUP BY ALL
