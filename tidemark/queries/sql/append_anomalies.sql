-- uses: decoded_log, build_anomalies
SELECT *, false AS is_new FROM decoded_log
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM anomaly_log) + row_number() OVER (ORDER BY region, vessel_id) AS id, *,
       true AS is_new
FROM build_anomalies
