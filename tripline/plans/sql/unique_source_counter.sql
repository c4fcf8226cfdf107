-- uses: sourced_events
SELECT tick, count(first_seen) AS unique_source_ips,
       count(*) FILTER (first_seen >= hour_ago) AS new_last_hour
FROM (SELECT tick, tick - INTERVAL 1 HOUR AS hour_ago
      FROM generate_series(TIMESTAMPTZ '2025-01-13 23:00:15', TIMESTAMPTZ '2025-01-14 23:00:00',
                           INTERVAL 15 SECONDS) AS ticks(tick))
LEFT JOIN (SELECT min(event_time) AS first_seen FROM sourced_events GROUP BY source_ip)
  ON first_seen < tick
GROUP BY tick
