-- uses: nodes
SELECT src_label, src_key, rel, dst_label, dst_key, count(*) AS reports,
       min(graph_edges.seen_at) AS first_seen, max(graph_edges.seen_at) AS last_seen,
       CASE WHEN a.node_key IS NULL THEN 'missing_source'
            WHEN b.node_key IS NULL THEN 'missing_target' ELSE 'loaded' END AS outcome
FROM graph_edges
LEFT JOIN nodes AS a ON a.node_label = src_label AND a.node_key = src_key
LEFT JOIN nodes AS b ON b.node_label = dst_label AND b.node_key = dst_key
GROUP BY ALL
