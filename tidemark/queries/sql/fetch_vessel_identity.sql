SELECT * FROM vessel_registry WHERE vessel_id IN (SELECT vessel.id FROM raw_events WHERE id IS NOT NULL)
