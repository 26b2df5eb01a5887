-- uses: event_cells
SELECT region, resolution, cell_id, count(*) AS intensity, count(*) FILTER (event_type = 'fishing') AS fishing_events,
       count(*) FILTER (event_type = 'gap') AS gap_events
FROM event_cells GROUP BY ALL
