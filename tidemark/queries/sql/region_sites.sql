-- uses: areas_in_bbox
SELECT a.* FROM areas_in_bbox a JOIN region_catalog USING (region)
WHERE len(site_ids) = 0 OR list_contains(site_ids, site_id::VARCHAR)
