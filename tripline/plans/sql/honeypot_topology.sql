-- uses: nodes, links
SELECT deployed.src AS honeypot, deployed.dst AS subnet, guarded.dst AS firewall,
       h.props['type'] AS honeypot_type, s.props['cidr'] AS cidr, f.props['model'] AS firewall_model
FROM links AS deployed
JOIN links AS guarded ON guarded.src = deployed.dst
JOIN nodes AS h ON h.node_label = 'Honeypot' AND h.node_key = deployed.src
JOIN nodes AS s ON s.node_label = 'Subnet' AND s.node_key = deployed.dst
JOIN nodes AS f ON f.node_label = 'Firewall' AND f.node_key = guarded.dst
WHERE deployed.kind = 'Honeypot DEPLOYED_IN Subnet'
    AND guarded.kind = 'Subnet PROTECTED_BY Firewall'
