-- uses: build_vessel_mart, dark_then_reappear
SELECT * REPLACE (coalesce(dark_then_reappear_count, 0) AS dark_then_reappear_count)
FROM build_vessel_mart LEFT JOIN dark_then_reappear USING (region, vessel_id)
