-- uses: events_once, nodes, links, address_blocks
WITH assets AS (
    SELECT props['address'] AS destination_ip, min(node_key) AS asset_key
    FROM nodes WHERE node_label = 'Asset' GROUP BY ALL
), subnets AS (
    SELECT address AS destination_ip, first(node_key ORDER BY size, node_key) AS subnet
    FROM nodes JOIN address_blocks ON cidr = props['cidr'] WHERE node_label = 'Subnet' GROUP BY ALL
), guards AS (
    SELECT src AS subnet, list(dst ORDER BY dst) AS firewalls
    FROM links WHERE kind = 'Subnet PROTECTED_BY Firewall' GROUP BY ALL
)
SELECT event_id, destination_ip, asset_key, subnet, coalesce(firewalls, []) AS firewalls
FROM events_once
LEFT JOIN assets USING (destination_ip)
LEFT JOIN subnets USING (destination_ip)
LEFT JOIN guards USING (subnet)
