-- uses: events_once
WITH totals AS (
    SELECT DISTINCT if(rank IS NULL, 'unknown', lower(severity)) AS level, event_time,
           count(*) OVER (PARTITION BY level ORDER BY event_time) AS so_far
    FROM events_once WHERE event_time IS NOT NULL
), grid AS (
    SELECT level, unnest(generate_series(TIMESTAMPTZ '2025-01-13 23:00:15',
                         TIMESTAMPTZ '2025-01-14 23:00:00', INTERVAL 15 SECONDS)) AS tick
    FROM (SELECT DISTINCT level FROM totals)
)
SELECT grid.level AS severity, tick,
       CASE WHEN grid.level IN ('high', 'critical') THEN 'high'
            WHEN grid.level = 'medium' THEN 'medium' ELSE 'low' END AS threat_level,
       coalesce(so_far, 0) AS events_total
FROM grid ASOF LEFT JOIN totals ON grid.level = totals.level AND tick > event_time
