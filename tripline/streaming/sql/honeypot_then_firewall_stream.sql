-- uses: parsed_messages
WITH contacts AS MATERIALIZED (
    SELECT topic, partition_no, msg_offset, family, doc['timestamp'].moment AS event_time,
           doc['source_ip'].text AS source_ip, doc['destination_ip'].text AS destination_ip,
           lower(doc['action'].text) AS action
    FROM parsed_messages
)
SELECT f.topic, f.partition_no, f.msg_offset, f.event_time, source_ip, f.destination_ip,
       count(*) AS honeypot_events, max(h.event_time) AS last_honeypot_time
FROM contacts AS f JOIN contacts AS h USING (source_ip)
WHERE f.family = 'firewall' AND f.action IN ('allow', 'permit') AND h.family = 'honeypot'
  AND epoch_us(f.event_time) - epoch_us(h.event_time) BETWEEN 0 AND 3600000000
GROUP BY ALL
