-- uses: classify_events
SELECT region,
       coalesce(nullif(translate(trim(vessel_flag, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
       ''),
                'UNKNOWN') AS flag_state,
       count(*) AS event_count, count(*) FILTER (proximity_zone = 'inside') AS events_inside,
       count(*) FILTER (proximity_zone = 'edge') AS events_edge, count(DISTINCT vessel_id) AS vessels,
       count(DISTINCT vessel_id) FILTER (proximity_zone = 'inside') AS vessels_inside,
       count(mpa_id) / count(*) AS near_share
FROM classify_events GROUP BY ALL
