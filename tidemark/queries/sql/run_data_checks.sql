-- uses: stage_events, stage_effort, stage_areas, build_vessel_mart
WITH checked(table_name, column_name, check_name, rows_checked, failures) AS (
    SELECT 'stage_events', unnest(['event_id', 'event_type', 'lat', 'lon']), 'not_null', count(*),
           count(*) - unnest([count(event_id), count(event_type), count(lat), count(lon)])
    FROM stage_events
    UNION ALL SELECT 'stage_effort', 'vessel_id', 'not_null', count(*), count(*) - count(vessel_id) FROM stage_effort
    UNION ALL SELECT 'stage_areas', 'mpa_id', 'not_null', count(*), count(*) - count(mpa_id) FROM stage_areas
    UNION ALL
    SELECT 'build_vessel_mart', 'vessel_id', 'not_null', count(*), count(*) - count(vessel_id) FROM build_vessel_mart
    UNION ALL
    SELECT 'stage_events', 'event_id', 'unique', count(*), count(*) FILTER (nth = 2)
    FROM (SELECT row_number() OVER (PARTITION BY region, event_id) AS nth FROM stage_events)
    UNION ALL
    SELECT 'stage_areas', 'mpa_id', 'unique', count(*), count(*) FILTER (nth = 2)
    FROM (SELECT row_number() OVER (PARTITION BY region, mpa_id) AS nth FROM stage_areas)
)
SELECT *, failures = 0 AS passed FROM checked
