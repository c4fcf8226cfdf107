-- uses: parsed_messages
WITH docs AS (
    SELECT *, abs(doc['geolocation.latitude'].number) <= 90
              AND abs(doc['geolocation.longitude'].number) <= 180 AS located
    FROM parsed_messages WHERE family = 'honeypot' AND doc IS NOT NULL
)
SELECT topic, partition_no, msg_offset, doc['timestamp'].moment AS event_time,
       doc['source_ip'].address AS source_ip, doc['destination_ip'].address AS destination_ip,
       doc['source_port'].int32 AS source_port, doc['destination_port'].int32 AS destination_port,
       doc['protocol'].text AS protocol, doc['honeypot_type'].text AS honeypot_type,
       doc['attack_type'].text AS attack_type, doc['severity'].text AS severity,
       doc['raw_log'].text AS raw_log,
       CASE WHEN located THEN doc['geolocation.latitude'].number END AS latitude,
       CASE WHEN located THEN doc['geolocation.longitude'].number END AS longitude,
       CASE WHEN doc['timestamp'].kind <> 'NULL' AND event_time IS NULL THEN 'timestamp'
            WHEN doc['source_ip'].kind <> 'NULL' AND source_ip IS NULL THEN 'source_ip'
            WHEN doc['destination_ip'].kind <> 'NULL' AND destination_ip IS NULL
                THEN 'destination_ip'
            WHEN doc['source_port'].kind <> 'NULL' AND source_port IS NULL THEN 'source_port'
            WHEN doc['destination_port'].kind <> 'NULL' AND destination_port IS NULL
                THEN 'destination_port'
            WHEN doc['geolocation'].kind <> 'NULL' AND latitude IS NULL THEN 'geolocation'
       END AS bad_field
FROM docs
