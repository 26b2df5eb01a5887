SELECT *, sqrt(2 * 36.1e0 * pow(7, 6 - resolution) / (3 * sqrt(3))) AS s
FROM (SELECT region, cos(radians((bbox[2] + bbox[4]) / 2)) AS cos0,
    unnest([3, 4, 5, 6, 7]) AS resolution FROM sea_regions)
