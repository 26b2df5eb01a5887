-- uses: recognised_files
SELECT item ->> 'id' AS id, item ->> 'type' AS type, item ->> 'start' AS start_time, item ->> 'end' AS end_time,
       {'lat': (item ->> '$.position.lat')::DOUBLE, 'lon': (item ->> '$.position.lon')::DOUBLE} AS position,
       {'id': item ->> '$.vessel.id', 'name': item ->> '$.vessel.name',
        'flag': item ->> '$.vessel.flag', 'type': item ->> '$.vessel.type'} AS vessel,
       item ->> '$.encounter.vessel.id' AS met_vessel_id, event_type, region, landed_at, path
FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM recognised_files WHERE readable AND event_type IS NOT NULL)
