-- uses: recognised_files
WITH reports AS (SELECT region, items FROM recognised_files WHERE readable AND event_type IS NULL)
SELECT region, item ->> 'vessel_id' AS vessel_id, item ->> 'report_month' AS report_month,
       (item ->> 'lat')::DOUBLE AS lat, (item ->> 'lon')::DOUBLE AS lon, item ->> 'flag' AS flag,
       item ->> 'gear_type' AS gear_type, try_cast(regexp_extract(item ->> 'hours', '^[-+.\deE]+$') AS DOUBLE) AS hours
FROM (SELECT region, unnest(items) AS item FROM reports)
UNION ALL BY NAME
SELECT * FROM raw_fishing_effort WHERE region NOT IN (SELECT region FROM reports)
