-- uses: apply_rules, latest_near_event
SELECT f.* EXCLUDE (region), flags, e.event_id AS alert_event_id, e.mpa_id AS alert_mpa_id
FROM vessel_features f JOIN apply_rules USING (region, vessel_id)
LEFT JOIN latest_near_event e ON (e.region, e.vessel_id) = (f.region, f.vessel_id) AND len(flags) > 0
