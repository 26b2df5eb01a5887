-- uses: dark_gap_evidence
SELECT region, vessel_id, count(*) AS dark_then_reappear_count FROM dark_gap_evidence GROUP BY ALL
