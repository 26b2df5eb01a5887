-- uses: region_catalog, stage_areas, site_shapes
WITH boxes AS (
    SELECT 'regions' AS layer, 'all' AS group_name, [min_lon, max_lon] AS lons,
           [min_lat, max_lat] AS lats FROM region_catalog
    UNION ALL
    SELECT 'areas', region, [p.x FOR p IN flatten(flatten(geom))], [p.y FOR p IN flatten(flatten(geom))]
    FROM stage_areas WHERE vertex_count > 0
    UNION ALL
    SELECT 'sites', source_file, [min_lon, max_lon], [min_lat, max_lat] FROM site_shapes WHERE vertex_count > 0
)
SELECT layer, group_name, count(*) AS members, min(list_min(lons)) AS min_lon, min(list_min(lats)) AS min_lat,
       max(list_max(lons)) AS max_lon, max(list_max(lats)) AS max_lat
FROM boxes GROUP BY ALL
