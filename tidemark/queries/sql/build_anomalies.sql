-- uses: latest_near_event, apply_rules
SELECT region, vessel_id, lon, lat, start_ts AS ts, reasons
FROM latest_near_event JOIN apply_rules USING (region, vessel_id)
WHERE len(flags) > 0
