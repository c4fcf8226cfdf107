-- uses: honeypot_ingest_stream, ipv4_addresses
WITH bursts AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, source_ip,
           count(*) AS event_count,
           arg_max(severity, list_position(['low', 'medium', 'high'], severity)) AS threat_level,
           string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS attack_category
    FROM honeypot_ingest_stream WHERE source_ip IS NOT NULL GROUP BY ALL HAVING count(*) > 10
)
SELECT window_start, source_ip, event_count, threat_level,
       if(threat_level = 'low', 0.4, 0.6)::DOUBLE AS confidence,
       if(threat_level = 'high', 'high', 'medium') AS priority, attack_category,
       'Investigate event ' || coalesce(attack_category, 'None') || ' from ' || source_ip
           AS description,
       if(address LIKE '10.%' OR address LIKE '192.168.%', 'suspicious', 'unknown') AS reputation
FROM bursts LEFT JOIN ipv4_addresses ON address = source_ip
