SELECT region, name, bbox[1] AS min_lon, bbox[2] AS min_lat, bbox[3] AS max_lon, bbox[4] AS max_lat,
       start_date, end_date, event_types, coalesce(site_ids, []) AS site_ids,
       coalesce(edge_buffer_km, 10) AS edge_buffer_km, coalesce(resolution, 6) AS resolution
FROM sea_regions
