-- uses: dedupe_events, landed_events
WITH arrived AS (WITH raw_events AS (FROM landed_events) FROM $dedupe_events),
together AS (SELECT *, false AS from_source FROM dedupe_events UNION ALL SELECT *, true FROM arrived)
SELECT region, event_id, event_type, start_ts, end_ts, lat, lon, vessel_id, landed_at,
       CASE WHEN NOT from_source THEN 'kept'
            WHEN count(*) OVER (PARTITION BY region, event_id) = 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM together
QUALIFY row_number() OVER (PARTITION BY region, event_id ORDER BY landed_at DESC, from_source) = 1
