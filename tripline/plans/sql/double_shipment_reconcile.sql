-- uses: parsed_messages
WITH copies AS (
    SELECT *, (CASE WHEN json_valid(doc['raw_log'].text)
                    THEN json_type(doc['raw_log'].text) = 'OBJECT' END) IS NOT TRUE AS shipped,
           if(shipped, body, doc['raw_log'].text) AS original
    FROM parsed_messages WHERE topic = 'honeypot-cowrie' AND doc IS NOT NULL
), identified AS (
    SELECT *, [CASE WHEN json_type(original, name) NOT IN ('OBJECT', 'ARRAY')
                    THEN original ->> name END
               FOR name IN ['session', 'timestamp', 'eventid']] AS texts,
           texts[1] AS session_id, texts[2] AS log_timestamp, texts[3] AS event_type,
           (shipped, appended_at, partition_no, msg_offset) AS preference
    FROM copies
)
SELECT session_id, log_timestamp, event_type,
       count(*) FILTER (NOT shipped) AS normalised_copies,
       count(*) FILTER (shipped) AS shipped_copies,
       arg_min(partition_no, preference) AS kept_partition,
       arg_min(msg_offset, preference) AS kept_offset
FROM identified WHERE session_id || log_timestamp || event_type IS NOT NULL GROUP BY ALL
