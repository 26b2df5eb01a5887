-- uses: encounter_links
WITH RECURSIVE reached(vessel_id, origin) AS (
    SELECT vessel_id, vessel_id FROM encounter_links GROUP BY vessel_id HAVING vessel_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN encounter_links USING (vessel_id) WHERE origin < partner
)
SELECT vessel_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, vessels_met
FROM (SELECT vessel_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT vessel_id, count(*) AS vessels_met FROM encounter_links GROUP BY ALL) USING (vessel_id)
