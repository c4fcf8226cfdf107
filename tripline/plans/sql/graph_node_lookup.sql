-- uses: nodes
WITH wanted(node_label, lookup_value) AS (
    SELECT 'IP', source_ip FROM raw_events
    UNION SELECT 'User', username FROM raw_events
    UNION SELECT 'Attack', technique_id FROM technique_map
    UNION SELECT 'Asset', host_name FROM host_snapshots
)
SELECT node_label, lookup_value, node_key, submission_id
FROM wanted
LEFT JOIN (SELECT *, if(node_label = 'Asset', props['hostname'], node_key)
    AS lookup_value FROM nodes)
USING (node_label, lookup_value)
WHERE lookup_value IS NOT NULL
