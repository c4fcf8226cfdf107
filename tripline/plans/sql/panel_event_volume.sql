-- uses: increases
SELECT series, tick, increase / 300 AS events_per_second
FROM increases
WHERE metric = 'security_events_total' AND seconds = 300
  AND tick > '2025-01-13 23:00:00' AND tick <= '2025-01-14 23:00:00'
