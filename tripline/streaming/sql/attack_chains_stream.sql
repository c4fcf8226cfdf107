-- uses: chain_events
SELECT source_ip, started_at, max(event_time) AS ended_at, count(*) AS event_count,
       arg_max(lower(severity), rank) AS severity
FROM chain_events GROUP BY ALL
