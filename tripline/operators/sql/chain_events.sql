-- uses: sourced_events, ipv4_addresses
-- The events of all chains, with the start of their chain.
WITH marked AS (
    SELECT *, (event_time <= lag(event_time) OVER in_order + INTERVAL 30 MINUTES) IS NOT TRUE
               AS opens
    FROM sourced_events WHERE source_ip IN (SELECT address FROM ipv4_addresses)
    WINDOW in_order AS (PARTITION BY source_ip ORDER BY event_time, event_id)
), runs AS (
    SELECT *, max(event_time) FILTER (opens)
                  OVER (PARTITION BY source_ip ORDER BY event_time, event_id) AS started_at
    FROM marked
)
SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY source_ip, started_at) >= 2
