-- uses: area_rings
WITH given_rings AS (SELECT *, 0.001::DOUBLE AS tolerance FROM area_rings)
SELECT region, mpa_id, polygon_id, if(len(simpler) >= 4, simpler, ring) AS ring FROM $simplified_rings
