-- uses: decoded_log
SELECT id, row_number() OVER (ORDER BY id DESC)::INT AS place, region, vessel_id, lon, lat, ts, reasons
FROM decoded_log WHERE region = 'amber_bank' QUALIFY place <= 50
