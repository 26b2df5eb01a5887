-- uses: assign_hex_cells
SELECT region, cell_id, count(*) AS intensity FROM assign_hex_cells GROUP BY ALL
