-- uses: build_anomalies, apply_rules
-- Every vessel's features and flags, with the id that its alert gets in an empty log.
SELECT f.*, flags, anomaly_id
FROM vessel_features f JOIN apply_rules USING (region, vessel_id)
LEFT JOIN (SELECT region, vessel_id, row_number() OVER (ORDER BY region, vessel_id) AS anomaly_id FROM build_anomalies)
    USING (region, vessel_id)
