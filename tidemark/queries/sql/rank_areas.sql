-- uses: area_leaderboard
SELECT region, mpa_id, score, area_rank FROM area_leaderboard WHERE region = 'amber_bank'
