-- uses: classify_events
SELECT region, coalesce(mpa_id, 'all') AS mpa_id, coalesce(event_month, 'all') AS event_month, count(*) AS event_count,
       count(DISTINCT vessel_id) AS vessels
FROM (SELECT *, strftime(start_ts, '%Y-%m') AS event_month FROM classify_events) e
WHERE e.mpa_id IS NOT NULL AND vessel_id IS NOT NULL AND start_ts IS NOT NULL
GROUP BY region, CUBE (e.mpa_id, e.event_month)
