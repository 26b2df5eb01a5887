-- uses: area_leaderboard, top_vessels
SELECT mpa_id, region, a.score,
       list({'vessel_id': vessel_id, 'score': v.score, 'reasons': reasons} ORDER BY v.place) AS top_vessels
FROM (SELECT DISTINCT ON (mpa_id) * FROM area_leaderboard ORDER BY mpa_id, region) a
JOIN top_vessels v USING (region)
GROUP BY ALL
