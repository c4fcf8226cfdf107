-- uses: parsed_messages
SELECT topic, partition_no, msg_offset, doc['timestamp'].moment AS event_time,
       doc['firewall_vendor'].text AS firewall_vendor, doc['action'].text AS action,
       doc['source_ip'].address AS source_ip, doc['destination_ip'].address AS destination_ip,
       doc['source_port'].int32 AS source_port, doc['destination_port'].int32 AS destination_port,
       doc['protocol'].text AS protocol, doc['bytes_sent'].int64 AS bytes_sent,
       doc['bytes_received'].int64 AS bytes_received, doc['rule_name'].text AS rule_name,
       doc['threat_category'].text AS threat_category,
       CASE WHEN doc['timestamp'].kind <> 'NULL' AND event_time IS NULL THEN 'timestamp'
            WHEN doc['source_ip'].kind <> 'NULL' AND source_ip IS NULL THEN 'source_ip'
            WHEN doc['destination_ip'].kind <> 'NULL' AND destination_ip IS NULL
                THEN 'destination_ip'
            WHEN doc['source_port'].kind <> 'NULL' AND source_port IS NULL THEN 'source_port'
            WHEN doc['destination_port'].kind <> 'NULL' AND destination_port IS NULL
                THEN 'destination_port'
            WHEN doc['bytes_sent'].kind <> 'NULL' AND bytes_sent IS NULL THEN 'bytes_sent'
            WHEN doc['bytes_received'].kind <> 'NULL' AND bytes_received IS NULL
                THEN 'bytes_received'
       END AS bad_field
FROM parsed_messages WHERE family = 'firewall' AND doc IS NOT NULL
