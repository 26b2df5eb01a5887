-- uses: classify_events
-- Every single catch is followed on its own, to each event at which it can come aboard a vessel.
WITH RECURSIVE events AS (
    SELECT c.*, met_vessel_id, row_number() OVER (PARTITION BY region ORDER BY c.start_ts, event_id) AS turn
    FROM classify_events c JOIN dedupe_events USING (region, event_id)
    WHERE c.vessel_id IS NOT NULL AND c.start_ts IS NOT NULL
),
ports AS (FROM events WHERE event_type = 'port_visit'),
loadings AS (
    SELECT l.*, ports.turn AS unloaded
    FROM (
        SELECT region, turn, NULL AS giver, vessel_id FROM events
        WHERE event_type = 'fishing' AND proximity_zone = 'inside'
        UNION ALL
        SELECT region, turn, unnest([vessel_id, met_vessel_id]), unnest([met_vessel_id, vessel_id]) FROM events
        WHERE event_type = 'encounter' AND met_vessel_id != vessel_id
    ) l
    ASOF LEFT JOIN ports ON l.region = ports.region AND l.vessel_id = ports.vessel_id AND l.turn < ports.turn
),
carried(region, caught, vessel_id, turn, unloaded, transfers) USING KEY (region, caught, vessel_id, turn) AS (
    SELECT region, turn, vessel_id, turn, unloaded, 0 FROM loadings WHERE giver IS NULL
    UNION ALL
    SELECT DISTINCT l.region, c.caught, l.vessel_id, l.turn, l.unloaded, c.transfers + 1
    FROM carried c JOIN loadings l ON l.region = c.region AND l.giver = c.vessel_id AND l.turn > c.turn
    ANTI JOIN recurring.carried r
        ON r.region = l.region AND r.caught = c.caught AND r.vessel_id = l.vessel_id AND r.turn = l.turn
    WHERE c.unloaded IS NULL OR l.turn < c.unloaded
)
SELECT DISTINCT ON (p.region, p.event_id) p.region, p.event_id, p.vessel_id, p.start_ts, p.lon, p.lat, transfers,
       s.event_id AS source_event_id, s.vessel_id AS source_vessel_id, s.mpa_id
FROM ports p JOIN carried c ON c.region = p.region AND c.unloaded = p.turn
JOIN events s ON s.region = c.region AND s.turn = c.caught
ORDER BY p.region, p.event_id, transfers, caught
