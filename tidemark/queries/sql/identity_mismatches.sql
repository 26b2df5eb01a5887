-- uses: dedupe_events
WITH judged AS (
    SELECT region, e.vessel_id, event_id, bool_or(upper(trim(flag, ' ')) = upper(trim(vessel_flag, ' '))) AS backed
    FROM dedupe_events e
    LEFT JOIN (FROM vessel_registry WHERE trim(flag, ' ') != '') r
      ON r.vessel_id = e.vessel_id AND coalesce(valid_from, '-infinity') <= start_ts
          AND coalesce(valid_to, 'infinity') > start_ts
    WHERE e.vessel_id IS NOT NULL AND start_ts IS NOT NULL AND trim(vessel_flag, ' ') != ''
    GROUP BY ALL
)
SELECT region, vessel_id, count(*) AS checked_events, count(*) FILTER (backed IS NULL) AS unregistered_events,
       count(*) FILTER (NOT backed) AS mismatched_events
FROM judged GROUP BY ALL HAVING unregistered_events + mismatched_events > 0
