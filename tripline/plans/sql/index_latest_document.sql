-- uses: topic_indexer_stream
WITH hits AS (
    SELECT index_pattern, index_name, topic, partition_no, msg_offset,
           doc['timestamp'].moment AS event_time
    FROM unnest(['honeypot-cowrie-*', 'honeypot-*', 'firewall-*', 'siem-*', '*-2025.01'])
         AS patterns(index_pattern)
    LEFT JOIN topic_indexer_stream ON index_name GLOB index_pattern
    LEFT JOIN parsed_messages USING (topic, partition_no, msg_offset)
), newest AS (
    SELECT DISTINCT ON (index_pattern) * FROM hits WHERE event_time IS NOT NULL
    ORDER BY index_pattern, event_time DESC, topic, partition_no, msg_offset
)
SELECT *
FROM (SELECT index_pattern, count(index_name) AS total_hits FROM hits GROUP BY ALL)
LEFT JOIN newest USING (index_pattern)
