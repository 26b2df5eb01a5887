-- uses: classify_events
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY region, vessel_id ORDER BY start_ts, event_id) AS nth,
           row_number() OVER (PARTITION BY region, vessel_id, mpa_id ORDER BY start_ts, event_id) AS nth_here
    FROM classify_events WHERE vessel_id IS NOT NULL AND start_ts IS NOT NULL
)
SELECT region, vessel_id, row_number() OVER (PARTITION BY region, vessel_id ORDER BY min(nth)) AS visit_no, mpa_id,
       min(start_ts) AS first_ts, max(start_ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (proximity_zone = 'inside') AS inside_events, count(*) FILTER (event_type = 'gap') AS gap_events
FROM runs WHERE mpa_id IS NOT NULL
GROUP BY region, vessel_id, mpa_id, nth - nth_here
