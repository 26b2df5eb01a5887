SELECT region, vessel_id, hours AS fishing_hours FROM raw_fishing_effort WHERE vessel_id IS NOT NULL
