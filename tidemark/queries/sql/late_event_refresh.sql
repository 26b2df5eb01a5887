-- uses: apply_rules
WITH early_events AS (FROM raw_events WHERE landed_at < '2024-03-25'),
early AS (WITH raw_events AS (FROM early_events) FROM $apply_rules)
SELECT region, vessel_id, coalesce(early.flags, []) AS flags_before, coalesce(late.flags, []) AS flags_after,
       coalesce(early.reasons, []) AS reasons_before, coalesce(late.reasons, []) AS reasons_after
FROM early FULL JOIN apply_rules late USING (region, vessel_id)
WHERE reasons_before != reasons_after
