WITH given_shapes AS (
    SELECT * EXCLUDE (geojson), [[[{'x': p[1], 'y': p[2]} FOR p IN ring] FOR ring IN polygon] FOR polygon IN (
        CASE WHEN NOT json_valid(geojson) THEN NULL
             WHEN (geojson ->> 'type') = 'Polygon' THEN [try_cast(json_extract(geojson, 'coordinates') AS DOUBLE[][][])]
             WHEN (geojson ->> 'type') = 'MultiPolygon'
                 THEN try_cast(json_extract(geojson, 'coordinates') AS DOUBLE[][][][])
        END)] AS given
    FROM world_sites WHERE source_file LIKE '%polygons'
)
SELECT feature_id, site_id, name, iucn_cat, source_file, geom, len(geom)::INT AS polygon_count,
       len(flatten(geom))::INT AS ring_count, len(positions)::INT AS vertex_count,
       list_min([p.x FOR p IN positions]) AS min_lon, list_min([p.y FOR p IN positions]) AS min_lat,
       list_max([p.x FOR p IN positions]) AS max_lon, list_max([p.y FOR p IN positions]) AS max_lat
FROM (SELECT *, flatten(flatten(geom)) AS positions FROM $usable_shapes)
