-- uses: dedupe_events, simple_area_rings
WITH given_points AS (SELECT *, 20 / 111 AS reach FROM dedupe_events WHERE located),
tested_rings AS (FROM simple_area_rings)
SELECT region, event_id, mpa_id, is_inside, distance FROM given_points JOIN $point_distances USING (region, lon, lat)
