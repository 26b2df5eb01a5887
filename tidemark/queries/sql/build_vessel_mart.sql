-- uses: classify_events, stage_effort
SELECT region, vessel_id, coalesce(sum(fishing_hours), 0) AS total_fishing_hours,
       count(*) FILTER (proximity_zone = 'inside') AS events_inside,
       count(*) FILTER (proximity_zone = 'edge') AS events_edge,
       count(*) FILTER (proximity_zone = 'outside') AS events_outside,
       count(*) FILTER (event_type = 'gap') AS gap_event_count,
       count(*) FILTER (proximity_zone = 'inside' AND event_type = 'encounter') AS encounter_count_inside,
       count(*) FILTER (proximity_zone = 'inside' AND event_type = 'loitering') AS loitering_count_inside
FROM (FROM classify_events UNION ALL BY NAME FROM stage_effort)
WHERE vessel_id IS NOT NULL GROUP BY ALL
