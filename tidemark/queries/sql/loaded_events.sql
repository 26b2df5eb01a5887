-- uses: landed_events
SELECT * EXCLUDE (path) FROM landed_events
UNION ALL BY NAME
SELECT * FROM raw_events WHERE region NOT IN (SELECT region FROM landed_events)
