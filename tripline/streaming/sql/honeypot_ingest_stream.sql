-- uses: parsed_lines, address_locations
SELECT line_id,
       coalesce(doc['src_ip'].text, 'None') || strftime(received_at, '_%Y-%m-%dT%H:%M:%S.%f')
           AS message_key,
       received_at AS event_time, 'cowrie' AS honeypot_type,
       doc['src_ip'].text AS source_ip, doc['src_port'].int32 AS source_port,
       if(doc['dst_port'] IS NULL, 2222, doc['dst_port'].int32) AS destination_port,
       doc['username'].text AS username, doc['password'].text AS password,
       if(doc['input'] IS NULL, '', doc['input'].text) AS command,
       doc['session'].text AS session_id, doc['eventid'].text AS event_type,
       CASE WHEN lower(event_type) IN ('cowrie.login.success', 'cowrie.command.input') THEN 'high'
            WHEN lower(event_type) = 'cowrie.login.failed' THEN 'medium' ELSE 'low' END AS severity,
       trimmed AS raw_log, country, city, latitude, longitude
FROM parsed_lines LEFT JOIN address_locations ON address = doc['src_ip'].text
WHERE feed = 'cowrie' AND doc IS NOT NULL
