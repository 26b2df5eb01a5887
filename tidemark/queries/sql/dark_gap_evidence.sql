-- uses: classify_events
SELECT region, gap.event_id AS gap_event_id, vessel_id, mpa_id, gap.end_ts AS gap_end_ts,
       back.event_id AS back_event_id,
       back.event_type AS back_event_type, back.start_ts AS back_ts,
       (epoch_us(back.start_ts) - epoch_us(gap.end_ts)) // 1000000 AS wait_seconds
FROM classify_events gap JOIN classify_events back USING (region, vessel_id, mpa_id)
WHERE gap.event_type = 'gap' AND back.event_type != 'gap' AND back.start_ts >= gap.end_ts
QUALIFY row_number() OVER (PARTITION BY region, gap.event_id ORDER BY back.start_ts, back.event_id) = 1
