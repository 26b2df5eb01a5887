-- uses: build_anomalies
SELECT region, a.vessel_id, ts, reasons, r.vessel_id IS NOT NULL AS identified, ship_name, flag, transponder
FROM build_anomalies a
LEFT JOIN vessel_registry r
  ON r.vessel_id = a.vessel_id AND coalesce(valid_from, '-infinity') <= ts AND coalesce(valid_to, 'infinity') > ts
QUALIFY row_number() OVER (
    PARTITION BY region, a.vessel_id ORDER BY valid_from DESC NULLS LAST, ship_name, flag, transponder) = 1
