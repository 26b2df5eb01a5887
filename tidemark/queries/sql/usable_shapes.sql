-- Each row of given_shapes with the usable polygons of its column given.
SELECT *, list_filter(coalesce(given, []), lambda polygon:
    len(polygon) > 0 AND len(polygon) = len(list_filter(polygon, lambda ring:
        len(ring) >= 4 AND ring[1].x = ring[-1].x AND ring[1].y = ring[-1].y
        AND len(list_filter(ring, lambda p: p.x IS NULL OR p.y IS NULL)) = 0))) AS geom
FROM given_shapes
