-- uses: hotspot_cells
SELECT region, cell_id, round(lon, 7) AS centre_lon, round(lat, 7) AS centre_lat,
       [[round(degrees((x + s * cos(radians(angle))) / 6371 / cos0), 7) + 0,
         round(degrees(asin(least(greatest((y + s * sin(radians(angle))) * cos0 / 6371, -1), 1))), 7) + 0]
        FOR angle IN [90, 150, 210, 270, 330, 30, 90]] AS ring
FROM hotspot_cells
