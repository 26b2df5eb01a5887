-- uses: stage_effort
SELECT region, vessel_id, coalesce(sum(fishing_hours), 0) AS total_fishing_hours FROM stage_effort GROUP BY ALL
