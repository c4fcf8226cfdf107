-- uses: firewall_ingest_stream
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, source_ip,
       count(*) AS event_count, count(DISTINCT destination_port) AS ports,
       count(DISTINCT destination_ip) AS targets,
       count(*) FILTER (lower(action) IN ('deny', 'drop', 'block')) AS blocked,
       CASE WHEN targets <= 10 THEN 'ports' WHEN ports <= 10 THEN 'targets' ELSE 'both' END
           AS scan_kind
FROM firewall_ingest_stream GROUP BY window_start, source_ip HAVING ports > 10 OR targets > 10
