SELECT DISTINCT ON (region) region, rows_processed, anomalies_count, duration_seconds, failed::INT AS failed,
       epoch_us(ts) / 1e6 AS run_epoch_seconds
FROM run_log ORDER BY region, ts DESC
