SELECT region, ts, rows_processed, anomalies_count, duration_seconds, failed,
       (SELECT sum(latest)::BIGINT
        FROM (SELECT arg_max(o.anomalies_count, o.ts) AS latest FROM run_log o WHERE o.ts <= r.ts GROUP BY o.region)
       ) AS all_regions_anomalies
FROM run_log r
WHERE ts >= (SELECT max(ts) FROM run_log) - INTERVAL 168 HOUR
