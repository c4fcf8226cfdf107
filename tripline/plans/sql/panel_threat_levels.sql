-- uses: samples
SELECT threat_level, sum(latest) AS total, count(*) AS series_count
FROM (SELECT series, threat_level, arg_max(reading, sampled_at) AS latest FROM samples
      WHERE metric = 'security_events_total'
        AND sampled_at > '2025-01-14 22:55:00' AND sampled_at <= '2025-01-14 23:00:00'
      GROUP BY ALL)
GROUP BY ALL
