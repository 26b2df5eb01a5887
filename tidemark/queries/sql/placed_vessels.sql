-- uses: baseline_vessel_scores
SELECT region, vessel_id, row_number() OVER (PARTITION BY region ORDER BY round(score, 6) DESC, vessel_id) AS place,
       score, flags, reasons, NULL::TIMESTAMP AS last_seen
FROM baseline_vessel_scores
