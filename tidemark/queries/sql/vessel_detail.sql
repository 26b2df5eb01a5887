-- uses: placed_vessels
SELECT DISTINCT ON (vessel_id) vessel_id, region, score, flags, reasons, last_seen
FROM placed_vessels WHERE vessel_id IN (SELECT vessel_id FROM anomaly_log)
ORDER BY vessel_id, region
