-- uses: hotspot_cells
SELECT region, cell_id, intensity FROM hotspot_cells
WHERE region = 'amber_bank' AND round(lon, 7) BETWEEN -35 AND -26 AND round(lat, 7) BETWEEN 48 AND 54
