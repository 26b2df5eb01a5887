-- uses: classify_events, month_windows
SELECT *, events_inside - lag(events_inside) OVER (PARTITION BY region ORDER BY window_start) AS inside_change
FROM (
    SELECT w.region, window_start, window_end, count(*) FILTER (proximity_zone = 'inside') AS events_inside,
           count(*) FILTER (proximity_zone = 'edge') AS events_edge,
           count(*) FILTER (proximity_zone = 'outside') AS events_outside,
           count(DISTINCT vessel_id) FILTER (proximity_zone = 'inside') AS vessels_inside
    FROM month_windows w
    LEFT JOIN classify_events e ON e.region = w.region AND start_ts::DATE BETWEEN window_start AND window_end
    GROUP BY ALL
)
