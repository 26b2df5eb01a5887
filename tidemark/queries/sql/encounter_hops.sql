-- uses: encounter_links, dark_then_reappear
WITH RECURSIVE reached(vessel_id, hops, source_vessel_id) USING KEY (vessel_id) AS (
    SELECT DISTINCT vessel_id, 0, vessel_id FROM dark_then_reappear
    UNION ALL
    SELECT partner, min(hops) + 1, min(source_vessel_id)
    FROM reached JOIN encounter_links USING (vessel_id)
    WHERE partner NOT IN (SELECT vessel_id FROM recurring.reached)
    GROUP BY partner
)
SELECT * FROM reached
