-- uses: event_distances
SELECT region, event_id, mpa_id, is_inside FROM event_distances WHERE is_inside OR distance <= 10 / 111
