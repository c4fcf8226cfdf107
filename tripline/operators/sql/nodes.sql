-- Each node with the props of its first submission.
SELECT * FROM graph_nodes WHERE node_key IS NOT NULL
QUALIFY submission_id = min(submission_id) OVER (PARTITION BY node_label, node_key)
