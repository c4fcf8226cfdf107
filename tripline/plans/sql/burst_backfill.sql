-- uses: sourced_events
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTES, event_time) + INTERVAL 5 MINUTES AS window_end,
       source_ip, count(*) AS event_count,
       string_agg(DISTINCT severity, ',' ORDER BY severity) AS severity_levels,
       string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS attack_types
FROM sourced_events GROUP BY ALL HAVING count(*) > 10
