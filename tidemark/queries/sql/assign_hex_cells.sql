-- uses: event_cells
SELECT region, event_id, cell_id FROM event_cells WHERE resolution = 6
