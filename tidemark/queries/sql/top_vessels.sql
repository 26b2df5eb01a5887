-- uses: placed_vessels
SELECT region, vessel_id, place::INT AS place, score, reasons FROM placed_vessels WHERE place <= 5
