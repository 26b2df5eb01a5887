SELECT id, row_number() OVER (ORDER BY id DESC)::INT AS place, region, vessel_id, lon, lat,
       coalesce(CASE WHEN NOT json_valid(reasons) THEN NULL
                     WHEN json_type(reasons, '$[0]') = 'VARCHAR' THEN nullif(reasons ->> '$[0]', '') END,
                'Flagged as anomalous.') AS headline
FROM (
    FROM anomaly_log SEMI JOIN sea_regions USING (region)
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY id DESC) <= 25
)
QUALIFY place <= 60
