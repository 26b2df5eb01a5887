-- Douglas-Peucker on each ring of given_rings, which also has a unique ring_id and a tolerance.
WITH RECURSIVE spans(ring_id, tolerance, i, p, first, a, b, kept) AS (
    SELECT ring_id, tolerance, i, p, 1::BIGINT, a, b, i IN (1, size)
    FROM (
        SELECT ring_id, tolerance, generate_subscripts(ring, 1) AS i, unnest(ring) AS p, a, b, size
        FROM (SELECT *, ring[1] AS a, ring[-1] AS b, len(ring) AS size FROM given_rings)
    )
    UNION ALL
    SELECT ring_id, tolerance, i, p, if(i < far.i, first, far.i), if(i < far.i, a, far.p), if(i < far.i, far.p, b),
           i = far.i
    FROM (
        SELECT *, min({'nearness': -gap, 'i': i, 'p': p}) OVER (PARTITION BY ring_id, first) AS far
        FROM (
            SELECT *, b.x - a.x AS dx, b.y - a.y AS dy,
                   if(dx = 0 AND dy = 0, 0,
                      least(greatest(((p.x - a.x) * dx + (p.y - a.y) * dy) / (dx * dx + dy * dy), 0), 1)) AS t,
                   sqrt(pow(p.x - (a.x + t * dx), 2) + pow(p.y - (a.y + t * dy), 2)) AS gap
            FROM spans WHERE NOT kept
        )
    )
    WHERE -far.nearness > tolerance
)
SELECT * FROM given_rings
JOIN (SELECT ring_id, list(p ORDER BY i) AS simpler FROM spans WHERE kept GROUP BY ring_id) USING (ring_id)
