-- uses: placed_vessels
SELECT * FROM placed_vessels WHERE region = 'amber_bank' AND round(score, 6) >= 10 ORDER BY place LIMIT 50 OFFSET 2
