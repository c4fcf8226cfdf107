-- uses: parsed_messages
SELECT partition_no, msg_offset, regexp_extract(path, '\d+')::INTEGER AS action_no,
       'action_' || concat_ws('/', topic, partition_no, msg_offset) || '_' || action_no
           AS action_id,
       doc[path || '.action'].text AS action_type, doc[path || '.priority'].text AS priority,
       doc[path || '.description'].text AS description,
       CASE WHEN doc[path || '.automated'].kind = 'BOOLEAN'
            THEN doc[path || '.automated'].text = 'true' END AS automated,
       if(doc['auto_response'].kind = 'BOOLEAN' AND doc['auto_response'].text = 'true',
          'completed', 'pending') AS status,
       appended_at AS created_at,
       CASE WHEN status = 'completed' THEN appended_at END AS completed_at
FROM parsed_messages JOIN json_values USING (body)
WHERE topic = 'response-actions' AND regexp_full_match(path, 'recommendations\[\d+\]')
QUALIFY bool_and(list_has_all(map_keys(doc), [
    path || name FOR name IN ['.action', '.priority', '.description', '.automated']
])) OVER (PARTITION BY partition_no, msg_offset)
