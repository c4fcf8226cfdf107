-- uses: sourced_events, ipv4_addresses, nodes
WITH related AS (
    SELECT source_ip, 'TARGETED' AS rel, node_key AS dst_key, 'Asset' AS dst_label, event_time
    FROM sourced_events JOIN nodes ON node_label = 'Asset' AND props['address'] = destination_ip
    UNION ALL
    SELECT source_ip, 'TRIED', username, 'User', event_time FROM sourced_events WHERE username <> ''
    UNION ALL
    SELECT source_ip, 'USED', technique_id, 'Attack', event_time
    FROM sourced_events JOIN (SELECT DISTINCT * FROM technique_map) USING (event_type)
    WHERE technique_id IS NOT NULL
)
SELECT source_ip, rel, dst_key, dst_label, count(*) AS event_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM related WHERE source_ip IN (SELECT address FROM ipv4_addresses) GROUP BY ALL
