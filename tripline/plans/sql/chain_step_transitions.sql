-- uses: chain_events
WITH steps AS (
    SELECT source_ip, started_at, lag(event_type) OVER in_order AS from_type, event_type AS to_type,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS gap
    FROM chain_events WHERE event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_ip, started_at ORDER BY event_time, event_id)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(DISTINCT (source_ip, started_at)) AS chains,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(gap) AS mean_gap_seconds
FROM steps WHERE from_type IS NOT NULL GROUP BY from_type, to_type
