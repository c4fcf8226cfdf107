-- uses: increases
WITH rates AS (
    SELECT tick, source_ip, sum(increase / 3600) AS events_per_second FROM increases
    WHERE metric = 'security_events_total' AND seconds = 3600
      AND tick > '2025-01-13 23:00:00' AND tick <= '2025-01-14 23:00:00'
    GROUP BY ALL
)
SELECT tick, (row_number() OVER ranking)::INTEGER AS place, source_ip, events_per_second
FROM rates
WINDOW ranking AS (PARTITION BY tick ORDER BY round(events_per_second, 9) DESC,
    source_ip NULLS LAST)
QUALIFY place <= 10
