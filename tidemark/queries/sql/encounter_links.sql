-- uses: dedupe_events
SELECT DISTINCT unnest([vessel_id, met_vessel_id]) AS vessel_id, unnest([met_vessel_id, e.vessel_id]) AS partner
FROM dedupe_events e WHERE event_type = 'encounter' AND e.vessel_id != met_vessel_id
