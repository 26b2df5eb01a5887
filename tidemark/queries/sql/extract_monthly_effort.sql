-- uses: region_catalog, month_windows
SELECT region, vessel_id, window_start, window_end, floor(10 * lon)::INT AS cell_x, floor(10 * lat)::INT AS cell_y,
       coalesce(sum(hours), 0) AS hours, count(*) AS reports
FROM daily_effort
JOIN region_catalog ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
JOIN month_windows USING (region)
WHERE vessel_id IS NOT NULL AND fished_on BETWEEN window_start AND window_end
GROUP BY ALL
