-- uses: parsed_messages, honeypot_docs_conform, firewall_docs_conform, siem_docs_conform
WITH checked AS (
    SELECT topic, partition_no, msg_offset, bad_field FROM honeypot_docs_conform
    UNION ALL SELECT topic, partition_no, msg_offset, bad_field FROM firewall_docs_conform
    UNION ALL SELECT topic, partition_no, msg_offset, bad_field FROM siem_docs_conform
)
SELECT topic, partition_no, msg_offset,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN bad_field IS NULL THEN 'indexed'
            ELSE 'refused' END AS outcome,
       CASE WHEN outcome = 'indexed' THEN topic || strftime(appended_at, '-%Y.%m') END
           AS index_name,
       nullif(try(decode(msg_key)), '') AS message_key
FROM parsed_messages LEFT JOIN checked USING (topic, partition_no, msg_offset)
WHERE family IS NOT NULL
