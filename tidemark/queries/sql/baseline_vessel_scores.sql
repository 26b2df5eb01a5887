-- uses: apply_rules
WITH summed AS (
    SELECT region, vessel_id,
           total_fishing_hours + events_inside + events_edge + events_outside + gap_event_count
               + encounter_count_inside + loitering_count_inside + dark_then_reappear_count AS raw_score
    FROM vessel_features
)
SELECT region, vessel_id, raw_score, if(high = low, 0, 100 * (raw_score - low) / (high - low)) AS anomaly_score,
       least(anomaly_score + 10 * len(flags), 100) AS score, flags, reasons
FROM summed
JOIN (SELECT region, min(raw_score) AS low, max(raw_score) AS high FROM summed GROUP BY ALL) USING (region)
JOIN apply_rules USING (region, vessel_id)
