-- uses: baseline_vessel_scores
SELECT *, rank() OVER (PARTITION BY region ORDER BY round(score, 6) DESC)::INT AS area_rank,
       row_number() OVER (ORDER BY round(score, 6) DESC, region, mpa_id)::INT AS place
FROM (
    SELECT region, mpa_id, avg(score) AS score
    FROM classify_events JOIN baseline_vessel_scores USING (region, vessel_id)
    WHERE proximity_zone != 'outside' GROUP BY ALL
)
