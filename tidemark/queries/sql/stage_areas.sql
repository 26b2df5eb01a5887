WITH given_shapes AS (SELECT * RENAME (geom AS given) FROM raw_mpas WHERE site_id IS NOT NULL)
SELECT region, site_id::VARCHAR AS mpa_id, name AS mpa_name, iucn_cat AS iucn_category, geom,
       (coalesce(len(given), 0) - len(geom))::INT AS dropped_polygons, len(flatten(flatten(geom)))::INT AS vertex_count
FROM $usable_shapes
