-- uses: classify_events
WITH visitors AS (
    SELECT region, mpa_id, vessel_id, count(*) AS event_count,
           count(*) FILTER (proximity_zone = 'inside') AS inside_events
    FROM classify_events WHERE mpa_id IS NOT NULL AND vessel_id IS NOT NULL GROUP BY ALL
)
SELECT region, mpa_id, vessel_id,
       row_number() OVER (PARTITION BY region, mpa_id ORDER BY event_count DESC, inside_events DESC, vessel_id)::INT
           AS place,
       event_count, inside_events, event_count / sum(event_count) OVER (PARTITION BY region, mpa_id) AS event_share
FROM visitors QUALIFY place <= 5
