-- uses: classify_events, classify_events_mercator
SELECT region, d.proximity_zone AS degree_zone, m.proximity_zone AS mercator_zone, count(*) AS event_count,
       count(DISTINCT d.vessel_id) AS vessels, count(*) / sum(count(*)) OVER (PARTITION BY region) AS event_share
FROM classify_events d JOIN classify_events_mercator m USING (region, event_id)
GROUP BY 1, 2, 3
