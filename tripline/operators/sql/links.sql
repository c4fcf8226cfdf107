-- uses: nodes
-- The distinct edges whose two ends are nodes; kind is like 'Asset CONNECTS_TO Asset'.
SELECT DISTINCT concat_ws(' ', src_label, rel, dst_label) AS kind, src_key AS src, dst_key AS dst
FROM graph_edges
JOIN nodes AS a ON a.node_label = src_label AND a.node_key = src_key
JOIN nodes AS b ON b.node_label = dst_label AND b.node_key = dst_key
