-- uses: event_area_matches
WITH strict_areas AS (SELECT region,
    mpa_id FROM stage_areas WHERE regexp_full_match(iucn_category, ' *[Ii][AaBbIi] *')),
hits AS (
    SELECT region, event_id, list(mpa_id) AS ids
    FROM event_area_matches SEMI JOIN strict_areas USING (region, mpa_id) WHERE is_inside GROUP BY ALL
)
SELECT region, vessel_id, count(*) AS event_count,
       sum(greatest(epoch_us(end_ts) - epoch_us(start_ts), 0)) / 3600e6 AS fishing_hours,
       list_sort(list_distinct(flatten(list(ids)))) AS mpa_ids
FROM dedupe_events JOIN hits USING (region, event_id)
WHERE event_type = 'fishing' AND vessel_id IS NOT NULL
GROUP BY ALL
