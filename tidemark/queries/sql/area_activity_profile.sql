-- uses: event_area_matches, build_buffered_areas
WITH matched AS (
    SELECT *, count(*) OVER (PARTITION BY region, event_id) > 1 AS shared
    FROM event_area_matches JOIN dedupe_events USING (region, event_id)
)
SELECT region, mpa_id, mpa_name, count(*) FILTER (is_inside) AS inside_events,
       count(*) FILTER (NOT is_inside) AS edge_events,
       count(*) FILTER (is_inside AND event_type = 'fishing') AS fishing_inside,
       count(*) FILTER (event_type = 'gap') AS gap_events, count(*) FILTER (shared) AS shared_events,
       count(DISTINCT vessel_id) AS vessels, min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM build_buffered_areas LEFT JOIN matched USING (region, mpa_id)
GROUP BY ALL
