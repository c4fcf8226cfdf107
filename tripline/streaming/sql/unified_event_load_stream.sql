-- uses: parsed_messages
SELECT topic, partition_no, msg_offset,
       coalesce(doc['timestamp'].moment, appended_at) AS event_time,
       family AS source_type,
       coalesce(doc['event_type'].text, doc['eventid'].text, doc['attack_type'].text,
                doc['action'].text) AS event_type,
       nullif(lower(doc['severity'].text), '') AS severity,
       if(doc['source_ip'].text IS NULL, doc['src_ip'].ipv4, doc['source_ip'].ipv4) AS source_ip,
       doc['destination_ip'].ipv4 AS destination_ip, doc['geolocation.country'].text AS country
FROM parsed_messages WHERE family IS NOT NULL AND doc IS NOT NULL
