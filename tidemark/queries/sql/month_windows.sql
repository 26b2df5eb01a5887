SELECT region, min(day)::DATE AS window_start, max(day)::DATE AS window_end
FROM (SELECT region, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM sea_regions)
GROUP BY region, date_trunc('month', day)
