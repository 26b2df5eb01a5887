-- uses: append_anomalies, area_leaderboard, build_hotspots
-- What a run over the raw tables stores per configured region.
SELECT region,
       (SELECT count(*) FROM classify_events WHERE region = r.region AND proximity_zone = 'inside') AS events_inside,
       (SELECT count(*) FROM classify_events WHERE region = r.region AND proximity_zone = 'edge') AS events_edge,
       (SELECT count(*) FROM classify_events WHERE region = r.region AND proximity_zone = 'outside') AS events_outside,
       (SELECT count(*) FROM apply_rules WHERE region = r.region) AS rows_processed,
       (SELECT count(*) FROM apply_rules WHERE region = r.region AND len(flags) > 0) AS flagged_vessels,
       (SELECT count(*) FROM area_leaderboard WHERE region = r.region) AS scored_areas,
       (SELECT count(*) FROM build_hotspots WHERE region = r.region) AS hotspot_cells,
       (SELECT count(*) FROM append_anomalies WHERE region = r.region AND is_new) AS new_anomalies,
       (SELECT count(*) FROM append_anomalies WHERE region = r.region) AS anomalies_count
FROM sea_regions r
