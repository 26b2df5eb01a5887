-- uses: apply_rules
SELECT vessel_id, flagged_regions, active_regions,
       [flag FOR flag IN ['effort_inside_mpa', 'gap_near_mpa', 'dark_then_reappear', 'encounter_inside_mpa',
                          'loitering_inside_mpa'] IF list_contains(raised, flag)] AS flags,
       (SELECT count(DISTINCT event_id) FROM classify_events e
        WHERE e.vessel_id = v.vessel_id AND proximity_zone = 'inside') AS inside_events
FROM (
    SELECT vessel_id, list(region ORDER BY region) FILTER (len(flags) > 0) AS flagged_regions,
           count(*)::INT AS active_regions, flatten(list(flags)) AS raised
    FROM apply_rules GROUP BY ALL
) v
WHERE len(flagged_regions) >= 2
