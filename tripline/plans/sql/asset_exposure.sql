-- uses: nodes, links, events_once
SELECT node_key AS asset_key, props['address'] AS address, props['criticality'] AS criticality,
       node_key IN (
           SELECT src FROM links WHERE kind = 'Asset DEPLOYED_IN Subnet'
           AND dst IN (SELECT src FROM links WHERE kind = 'Subnet PROTECTED_BY Firewall')
       ) AS protected,
       (SELECT count(*) FROM links WHERE kind = 'User HAS_ACCESS Asset' AND dst = node_key)
           AS users_with_access,
       count(event_id) AS event_count, count(*) FILTER (severe) AS severe_events,
       count(DISTINCT source_ip) AS sources
FROM nodes LEFT JOIN events_once ON destination_ip = props['address']
WHERE node_label = 'Asset' GROUP BY node_key, address, criticality
