-- uses: parsed_messages
SELECT topic, partition_no, msg_offset,
       CASE WHEN lower(doc['severity'].text) IN ('high', 'critical') THEN 'high'
            WHEN lower(doc['severity'].text) = 'medium' THEN 'medium' ELSE 'low' END
                AS threat_level,
       if(threat_level = 'low', 0.4, 0.6)::DOUBLE AS confidence,
       if(doc['event_type'] IS NULL, 'unknown', doc['event_type'].text) AS attack_category,
       if(threat_level = 'high', 'high', 'medium') AS priority,
       'Investigate event ' || coalesce(doc['event_type'].text, 'None')
           || ' from ' || coalesce(doc['source_ip'].text, 'None') AS description,
       'action_' || concat_ws('/', topic, partition_no, msg_offset) || '_0' AS action_id,
       'investigate' AS action_type, 'pending' AS action_status, false AS auto_response,
       if(doc['source_ip'].ipv4 LIKE '10.%' OR doc['source_ip'].ipv4 LIKE '192.168.%',
          'suspicious', 'unknown') AS reputation,
       if(reputation = 'suspicious', 0.7, 0)::DOUBLE AS reputation_confidence
FROM parsed_messages
WHERE topic IN ('processed-security-events', 'enriched-events') AND doc IS NOT NULL
