-- uses: simple_area_rings
SELECT region, mpa_id, mpa_name, count(DISTINCT polygon_id)::INT AS polygon_count, count(*)::INT AS vertex_count,
       10 / 111 AS radius, min(p.x) - 10 / 111 AS min_lon, min(p.y) - 10 / 111 AS min_lat,
       max(p.x) + 10 / 111 AS max_lon, max(p.y) + 10 / 111 AS max_lat
FROM (SELECT region, mpa_id, polygon_id, unnest(ring) AS p FROM simple_area_rings)
JOIN (SELECT region, mpa_id, min(mpa_name) AS mpa_name FROM stage_areas GROUP BY ALL) USING (region, mpa_id)
GROUP BY region, mpa_id, mpa_name
