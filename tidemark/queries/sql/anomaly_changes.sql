-- uses: build_anomalies
WITH logged AS (
    SELECT *, count(*) OVER (PARTITION BY region, vessel_id) AS times FROM anomaly_log
    QUALIFY id = max(id) OVER (PARTITION BY region, vessel_id)
)
SELECT region, vessel_id,
       CASE WHEN l.id IS NULL THEN 'new' WHEN a.vessel_id IS NULL THEN 'cleared' ELSE 'repeat' END AS status,
       coalesce(times, 0) AS times_logged, l.id AS last_logged_id, l.ts AS last_logged_ts, a.ts AS current_ts, a.reasons
FROM build_anomalies a FULL JOIN logged l USING (region, vessel_id)
