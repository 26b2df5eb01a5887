SELECT *, coalesce(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, false)
       AS readable
FROM (
    SELECT path, landed_at, split_part(path, '/', 2) AS region,
           nullif(regexp_extract(path, '/events_(\w+)\.json$', 1), '') AS event_type,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM landed_files
    WHERE regexp_full_match(path,
        '[^/]+/[^/]+/(fishing_effort|events_(fishing|encounter|loitering|port_visit|gap))\.json')
)
WHERE region IN (SELECT region FROM sea_regions)
