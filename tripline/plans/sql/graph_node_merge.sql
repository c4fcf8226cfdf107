WITH submissions AS (
    SELECT *, list_sort(coalesce(map_entries(props), [])) AS entries,
           if(node_label IN ('IP', 'Asset') AND node_key IS NOT NULL, NULL, submission_id) AS exempt
    FROM graph_nodes
)
SELECT submission_id, node_label, node_key,
       if(row_number() OVER rivals = 1, 'created', 'conflict') AS outcome,
       first(submission_id) OVER rivals AS kept_submission_id,
       entries IS DISTINCT FROM first(entries) OVER rivals AS props_differ
FROM submissions WINDOW rivals AS (PARTITION BY node_label, node_key, exempt ORDER BY submission_id)
