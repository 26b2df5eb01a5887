SELECT * REPLACE (
    CASE WHEN NOT json_valid(reasons) THEN NULL
         WHEN json_type(reasons) = 'ARRAY' AND len([t FOR t IN json_type(reasons, '$[*]') IF t != 'VARCHAR']) = 0
         THEN reasons ->> '$[*]' END AS reasons)
FROM anomaly_log
