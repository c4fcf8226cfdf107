-- uses: parsed_messages
WITH honeypot_events AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, doc['timestamp'].moment) AS window_start,
           doc['source_ip'].text AS source_ip, doc['severity'].text AS severity,
           doc['event_type'].text AS event_type
    FROM parsed_messages WHERE topic = 'honeypot-cowrie'
)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, source_ip,
       count(*) AS event_count,
       string_agg(DISTINCT severity, ',' ORDER BY severity) AS severity_levels,
       string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS attack_types
FROM honeypot_events WHERE window_start IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL HAVING count(*) > 10
