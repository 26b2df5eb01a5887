-- uses: loaded_events, loaded_effort
WITH raw_events AS (FROM loaded_events), raw_fishing_effort AS (FROM loaded_effort)
SELECT * FROM $stored_counts
