-- uses: recognised_files
SELECT path, region, landed_at FROM recognised_files WHERE NOT readable
